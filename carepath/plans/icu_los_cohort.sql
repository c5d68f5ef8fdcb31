WITH iv AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
)
SELECT subject_id, hadm_id, stay_id, intime, outtime, los, age, gender, ethnicity, insurance, CASE WHEN los > 3 THEN 1 ELSE 0 END AS label FROM iv WHERE los IS NOT NULL
