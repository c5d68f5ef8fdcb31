WITH terms(term) AS (VALUES ('heart failure'), ('kidney infection'), ('MÉNIÈRE')),
matches AS (
  SELECT DISTINCT term, icd_code, icd_version, title FROM terms, dictionaries
  WHERE source = 'DIAGNOSIS' AND len(list_filter(string_split(term, ' '), lambda w: NOT contains(lower(title), lower(w)))) = 0
)
SELECT term, d.icd_code, d.icd_version, title, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS patients
FROM matches m JOIN diagnoses_icd d ON d.icd_code = m.icd_code AND d.icd_version = m.icd_version
GROUP BY ALL
