WITH c AS (SELECT icd_code, count(DISTINCT subject_id) AS patients FROM diagnoses_icd GROUP BY icd_code)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, icd_code) AS INTEGER) AS rank, icd_code, patients
FROM c ORDER BY patients DESC, icd_code LIMIT 50
