WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
dir AS (
  SELECT DISTINCT lpad(split_part(productndc, '-', 1), 5, '0') ||
         lpad(substr(productndc, strpos(productndc, '-') + 1), 4, '0') AS product_key,
         lower(coalesce(nonproprietaryname, '')) AS nonproprietaryname, pharm_classes
  FROM ndc_map
),
rx AS (
  SELECT r.*, hv.admittime, substr(lpad(r.ndc, 11, '0'), 1, 9) AS product_key
  FROM prescriptions r JOIN hv ON r.hadm_id = hv.hadm_id WHERE r.ndc IS NOT NULL
)
SELECT rx.subject_id, rx.hadm_id, rx.pharmacy_id, rx.starttime, rx.stoptime,
  replace(regexp_replace(lower(coalesce(rx.drug, '')), '^\s+|\s+$', '', 'g'), ' ', '_') AS drug_name,
  dir.nonproprietaryname,
  CASE WHEN dir.pharm_classes IS NULL THEN NULL
       ELSE list_filter(string_split(dir.pharm_classes, ','), lambda x: contains(x, '[EPC]')) END AS epc,
  rx.dose_val_rx, rx.starttime - rx.admittime AS start_time_from_admit,
  rx.stoptime - rx.admittime AS stop_time_from_admit
FROM rx JOIN dir ON rx.product_key = dir.product_key
