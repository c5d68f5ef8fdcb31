SELECT 'patients' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL) AS rows_rejected FROM patients
UNION ALL
SELECT 'admissions' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR hadm_id IS NULL OR admittime IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR hadm_id IS NULL OR admittime IS NULL) AS rows_rejected FROM admissions
UNION ALL
SELECT 'icustays' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR hadm_id IS NULL OR stay_id IS NULL OR intime IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR hadm_id IS NULL OR stay_id IS NULL OR intime IS NULL) AS rows_rejected FROM icustays
UNION ALL
SELECT 'diagnoses_icd' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR hadm_id IS NULL OR icd_code IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR hadm_id IS NULL OR icd_code IS NULL) AS rows_rejected FROM diagnoses_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR hadm_id IS NULL OR icd_code IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR hadm_id IS NULL OR icd_code IS NULL) AS rows_rejected FROM procedures_icd
UNION ALL
SELECT 'labevents' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR itemid IS NULL OR charttime IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR itemid IS NULL OR charttime IS NULL) AS rows_rejected FROM labevents
UNION ALL
SELECT 'prescriptions' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR hadm_id IS NULL OR starttime IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR hadm_id IS NULL OR starttime IS NULL) AS rows_rejected FROM prescriptions
UNION ALL
SELECT 'chartevents' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR stay_id IS NULL OR itemid IS NULL OR charttime IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR stay_id IS NULL OR itemid IS NULL OR charttime IS NULL) AS rows_rejected FROM chartevents
UNION ALL
SELECT 'inputevents' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR stay_id IS NULL OR starttime IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR stay_id IS NULL OR starttime IS NULL) AS rows_rejected FROM inputevents
UNION ALL
SELECT 'notes' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (subject_id IS NULL OR hadm_id IS NULL OR text IS NULL)) AS rows_written, count(*) FILTER (WHERE subject_id IS NULL OR hadm_id IS NULL OR text IS NULL) AS rows_rejected FROM notes
UNION ALL
SELECT 'icd_map' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (diagnosis_code IS NULL OR icd10cm IS NULL)) AS rows_written, count(*) FILTER (WHERE diagnosis_code IS NULL OR icd10cm IS NULL) AS rows_rejected FROM icd_map
UNION ALL
SELECT 'ndc_map' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (productndc IS NULL)) AS rows_written, count(*) FILTER (WHERE productndc IS NULL) AS rows_rejected FROM ndc_map
