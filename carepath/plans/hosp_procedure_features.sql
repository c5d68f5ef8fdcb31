WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
p AS (SELECT DISTINCT * FROM procedures_icd)
SELECT p.subject_id, p.hadm_id, p.seq_num, p.chartdate, p.icd_code, p.icd_version,
  CAST(p.chartdate AS TIMESTAMP) - hv.admittime AS proc_time_from_admit
FROM p JOIN hv ON p.hadm_id = hv.hadm_id
WHERE p.icd_version IN (10) AND p.subject_id IS NOT NULL AND p.seq_num IS NOT NULL
  AND p.chartdate IS NOT NULL AND p.icd_code IS NOT NULL
