WITH first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
), dx AS (
  SELECT d.*, CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END AS new_code,
         substr(CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_map ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = first_map.diagnosis_code
)
SELECT icd_version, count(*) AS rows, count(DISTINCT hadm_id) AS visits,
  count(DISTINCT icd_code) AS codes_before, count(DISTINCT new_code) AS codes_after,
  count(*) FILTER (WHERE new_code IS NULL) AS unmapped_rows
FROM dx GROUP BY icd_version
