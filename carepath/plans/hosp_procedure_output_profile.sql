WITH cohort AS (
  SELECT s.stay_id FROM icustays s JOIN patients p ON s.subject_id = p.subject_id JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
),
events AS (
  SELECT 'PROC' AS modality, stay_id, itemid FROM (SELECT DISTINCT stay_id, itemid, starttime FROM procedureevents)
  UNION ALL
  SELECT 'OUT', stay_id, itemid FROM (SELECT DISTINCT * FROM outputevents)
  WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND stay_id IS NOT NULL AND charttime IS NOT NULL
    AND itemid IS NOT NULL AND value IS NOT NULL AND valueuom IS NOT NULL
)
SELECT modality, itemid, count(*) AS total_count, count(DISTINCT stay_id) AS stays,
       count(*) / count(DISTINCT stay_id) AS mean_frequency
FROM events WHERE stay_id IN (SELECT stay_id FROM cohort) GROUP BY ALL
