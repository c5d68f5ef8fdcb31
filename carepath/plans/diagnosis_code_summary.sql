WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
), dx AS (
  SELECT d.*, CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END AS new_code,
         substr(CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_map ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = first_map.diagnosis_code
)
, cohort AS (SELECT * FROM dx WHERE hadm_id IN (SELECT hadm_id FROM hv)),
coded AS (
  SELECT 'raw' AS grouping, icd_code AS code, hadm_id FROM cohort
  UNION ALL SELECT 'icd10', new_code, hadm_id FROM cohort
  UNION ALL SELECT 'root', root, hadm_id FROM cohort
)
SELECT grouping, code, count(*) AS total_count, count(*) / count(DISTINCT hadm_id) AS mean_frequency
FROM coded WHERE code IS NOT NULL GROUP BY ALL
