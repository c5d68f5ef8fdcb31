SELECT pharmacy_id, drug,
  replace(regexp_replace(lower(coalesce(drug, '')), '^\s+|\s+$', '', 'g'), ' ', '_') AS drug_name
FROM prescriptions
