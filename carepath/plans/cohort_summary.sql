SELECT 'hosp_mortality' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
)
SELECT subject_id, hadm_id, admittime, dischtime, los_days, age, gender, ethnicity, insurance, CASE WHEN dod IS NOT NULL AND CAST(dod AS TIMESTAMP) BETWEEN admittime AND dischtime THEN 1 ELSE 0 END AS label FROM hv
)
UNION ALL
SELECT 'icu_mortality' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH iv AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
)
SELECT subject_id, hadm_id, stay_id, intime, outtime, los, age, gender, ethnicity, insurance, CASE WHEN dod IS NOT NULL AND CAST(dod AS TIMESTAMP) BETWEEN intime AND outtime THEN 1 ELSE 0 END AS label FROM iv
)
UNION ALL
SELECT 'hosp_los' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
)
SELECT subject_id, hadm_id, admittime, dischtime, los_days, age, gender, ethnicity, insurance, CASE WHEN los_days > 3 THEN 1 ELSE 0 END AS label FROM hv
)
UNION ALL
SELECT 'icu_los' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH iv AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
)
SELECT subject_id, hadm_id, stay_id, intime, outtime, los, age, gender, ethnicity, insurance, CASE WHEN los > 3 THEN 1 ELSE 0 END AS label FROM iv WHERE los IS NOT NULL
)
UNION ALL
SELECT 'hosp_readmission' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
hr AS (SELECT * FROM hv WHERE hospital_expire_flag IS DISTINCT FROM 1 ),
hit AS (
  SELECT DISTINCT x.hadm_id FROM hr x JOIN hr y
    ON x.subject_id = y.subject_id AND y.hadm_id <> x.hadm_id
   AND y.admittime > x.dischtime AND y.admittime <= x.dischtime + INTERVAL 30 DAY
)
SELECT subject_id, hadm_id, admittime, dischtime, los_days, age, gender, ethnicity, insurance, CASE WHEN hadm_id IN (SELECT hadm_id FROM hit) THEN 1 ELSE 0 END AS label FROM hr
)
UNION ALL
SELECT 'icu_readmission' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH iv AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
),
ir AS (SELECT * FROM iv WHERE NOT (dod IS NOT NULL AND CAST(dod AS TIMESTAMP) < outtime)),
hit AS (
  SELECT DISTINCT x.stay_id FROM ir x JOIN ir y
    ON x.subject_id = y.subject_id AND y.stay_id <> x.stay_id
   AND y.intime > x.outtime AND y.intime <= x.outtime + INTERVAL 30 DAY
)
SELECT subject_id, hadm_id, stay_id, intime, outtime, los, age, gender, ethnicity, insurance, CASE WHEN stay_id IN (SELECT stay_id FROM hit) THEN 1 ELSE 0 END AS label FROM ir
)
UNION ALL
SELECT 'phenotype_readmission' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM (
WITH first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
), dx AS (
  SELECT d.*, CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END AS new_code,
         substr(CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_map ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = first_map.diagnosis_code
),
hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
    AND a.hadm_id IN (SELECT hadm_id FROM dx WHERE regexp_matches(root, 'I50'))
),
hr AS (SELECT * FROM hv WHERE hospital_expire_flag IS DISTINCT FROM 1 ),
hit AS (
  SELECT DISTINCT x.hadm_id FROM hr x JOIN hr y
    ON x.subject_id = y.subject_id AND y.hadm_id <> x.hadm_id
   AND y.admittime > x.dischtime AND y.admittime <= x.dischtime + INTERVAL 30 DAY
)
SELECT subject_id, hadm_id, admittime, dischtime, los_days, age, gender, ethnicity, insurance, CASE WHEN hadm_id IN (SELECT hadm_id FROM hit) THEN 1 ELSE 0 END AS label FROM hr
)
