WITH m AS (
  SELECT line_no, CASE WHEN pharm_classes IS NULL THEN []
                       ELSE list_transform(string_split(pharm_classes, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS cls
  FROM ndc_map
),
c AS (SELECT DISTINCT unnest(cls) AS drug_class FROM m)
SELECT m.line_no, c.drug_class, CAST(list_contains(m.cls, c.drug_class) AS INTEGER) AS member
FROM m CROSS JOIN c
