WITH d AS (SELECT subject_id, hadm_id, substr(icd_code, 1, 3) AS root FROM diagnoses_icd),
top AS (SELECT root FROM (SELECT root, count(DISTINCT subject_id) AS n FROM d GROUP BY root)
        ORDER BY n DESC, root LIMIT 20)
SELECT DISTINCT hadm_id, root, 1 AS present FROM d WHERE root IN (SELECT root FROM top)
