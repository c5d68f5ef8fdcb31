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
