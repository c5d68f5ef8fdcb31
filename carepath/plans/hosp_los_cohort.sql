WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
)
SELECT subject_id, hadm_id, admittime, dischtime, los_days, age, gender, ethnicity, insurance, CASE WHEN los_days > 3 THEN 1 ELSE 0 END AS label FROM hv
