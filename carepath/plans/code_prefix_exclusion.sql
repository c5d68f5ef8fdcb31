SELECT subject_id, hadm_id, seq_num, icd_code FROM diagnoses_icd
WHERE NOT starts_with(icd_code, 'V') AND NOT starts_with(icd_code, 'E')
