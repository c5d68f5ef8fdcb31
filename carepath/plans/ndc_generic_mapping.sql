WITH dir AS (
  SELECT DISTINCT lpad(split_part(productndc, '-', 1), 5, '0') ||
         lpad(substr(productndc, strpos(productndc, '-') + 1), 4, '0') AS product_key,
         lower(coalesce(nonproprietaryname, '')) AS generic_name
  FROM ndc_map
), rx AS (
  SELECT pharmacy_id, ndc, substr(lpad(ndc, 11, '0'), 1, 9) AS product_key
  FROM prescriptions WHERE ndc IS NOT NULL
)
SELECT rx.pharmacy_id, rx.ndc, rx.product_key, dir.generic_name
FROM rx JOIN dir ON rx.product_key = dir.product_key
