WITH first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
), dx AS (
  SELECT d.*, CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END AS new_code,
         substr(CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_map ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = first_map.diagnosis_code
),
v AS (SELECT labevent_id, itemid, valuenum FROM labevents WHERE valuenum IS NOT NULL AND valuenum <> 0),
q AS (SELECT itemid, list_sort(list_distinct(quantile_cont(valuenum, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e
      FROM v GROUP BY itemid),
qt AS (
  SELECT v.labevent_id, v.itemid, v.valuenum,
    CASE WHEN len(q.e) = 1 THEN 'dyn_' || CAST(v.itemid AS VARCHAR)
         ELSE CAST(v.itemid AS VARCHAR) || '_' ||
              CAST(len(list_filter(list_slice(q.e, 2, len(q.e) - 1), lambda x: x < v.valuenum)) AS VARCHAR) END AS token
  FROM v JOIN q ON v.itemid = q.itemid
),
allt AS (
  SELECT 'PAD' AS token, 0 AS g, 0 AS sub, 'special' AS token_group
  UNION ALL SELECT 'CLS', 0, 1, 'special'
  UNION ALL SELECT 'SEP', 0, 2, 'special'
  UNION ALL SELECT DISTINCT root, 1, 0, 'diag' FROM dx WHERE root IS NOT NULL
  UNION ALL SELECT DISTINCT token, 2, 0, 'value' FROM qt
  UNION ALL SELECT 'UNK', 3, 0, 'special'
)
SELECT token, CAST(row_number() OVER (ORDER BY g, sub, token) - 1 AS INTEGER) AS id, token_group FROM allt
