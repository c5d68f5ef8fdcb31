SELECT 'DIAGNOSIS' AS source, d.subject_id, d.hadm_id, d.icd_code AS code, d.icd_version, t.title
FROM diagnoses_icd d JOIN dictionaries t
  ON t.source = 'DIAGNOSIS' AND t.icd_code = d.icd_code AND t.icd_version = d.icd_version
UNION ALL
SELECT 'PROCEDURE', p.subject_id, p.hadm_id, p.icd_code, p.icd_version, t.title
FROM procedures_icd p JOIN dictionaries t
  ON t.source = 'PROCEDURE' AND t.icd_code = p.icd_code AND t.icd_version = p.icd_version
UNION ALL
SELECT 'LAB', l.subject_id, l.hadm_id, CAST(l.itemid AS VARCHAR), NULL, t.title
FROM labevents l JOIN dictionaries t ON t.source = 'LAB' AND t.itemid = l.itemid
