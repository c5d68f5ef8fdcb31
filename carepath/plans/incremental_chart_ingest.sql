SELECT subject_id, hadm_id, stay_id, charttime, storetime, itemid, value, valuenum, valueuom, warning
FROM chartevents WHERE stay_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL
