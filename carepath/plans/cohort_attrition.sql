WITH first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
),
carriers AS (
  SELECT DISTINCT d.hadm_id
  FROM diagnoses_icd d LEFT JOIN first_map m ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = m.diagnosis_code
  WHERE substr(CASE WHEN d.icd_version = 9 THEN m.icd10 ELSE d.icd_code END, 1, 3) LIKE '%I50%'
),
visits AS (
  SELECT 'hosp' AS setting, a.subject_id, a.hadm_id, a.hospital_expire_flag IS DISTINCT FROM 1 AS survived,
         p.subject_id IS NOT NULL AS linked, coalesce(p.anchor_age >= 18, false) AS adult,
         a.admittime IS NOT NULL AND a.dischtime IS NOT NULL AS valid, true AS has_los
  FROM admissions a LEFT JOIN patients p ON a.subject_id = p.subject_id
  UNION ALL
  SELECT 'icu', s.subject_id, s.hadm_id, NOT coalesce(CAST(p.dod AS TIMESTAMP) < s.outtime, false),
         p.subject_id IS NOT NULL AND a.hadm_id IS NOT NULL, coalesce(p.anchor_age >= 18, false),
         s.intime IS NOT NULL AND s.outtime IS NOT NULL, s.los IS NOT NULL
  FROM icustays s LEFT JOIN patients p ON s.subject_id = p.subject_id LEFT JOIN admissions a ON s.hadm_id = a.hadm_id
),
tasks(task, setting) AS (VALUES ('hosp_mortality', 'hosp'), ('icu_mortality', 'icu'), ('hosp_los', 'hosp'), ('icu_los', 'icu'),
  ('hosp_readmission', 'hosp'), ('icu_readmission', 'icu'), ('phenotype_readmission', 'hosp')),
steps(step, name) AS (VALUES (0, 'all'), (1, 'survivors'), (2, 'disease'), (3, 'linked'), (4, 'adults'), (5, 'valid')),
left_over AS (
  SELECT t.task, s.step, s.name, v.subject_id,
         (s.step < 1 OR task NOT LIKE '%readmission' OR survived)
         AND (s.step < 2 OR task <> 'phenotype_readmission' OR v.hadm_id IN (SELECT hadm_id FROM carriers))
         AND (s.step < 3 OR linked) AND (s.step < 4 OR adult) AND (s.step < 5 OR valid AND (task <> 'icu_los' OR has_los)) AS stays
  FROM tasks t JOIN visits v USING (setting) CROSS JOIN steps s
),
counts AS (
  SELECT task, step, name, count(*) FILTER (WHERE stays) AS visits, count(DISTINCT subject_id) FILTER (WHERE stays) AS patients
  FROM left_over GROUP BY ALL
)
SELECT task, CAST(step AS INTEGER) AS step, name, visits, patients,
       coalesce(lag(visits) OVER (PARTITION BY task ORDER BY step) - visits, 0) AS removed
FROM counts
