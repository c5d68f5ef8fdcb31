SELECT s.stay_id,
  coalesce(CAST(p.dod AS TIMESTAMP) BETWEEN a.admittime AND a.dischtime, false)
   OR coalesce(a.deathtime BETWEEN a.admittime AND a.dischtime, false) AS in_hospital,
  coalesce(CAST(p.dod AS TIMESTAMP) BETWEEN s.intime AND s.outtime, false)
   OR coalesce(a.deathtime BETWEEN s.intime AND s.outtime, false) AS in_unit
FROM icustays s JOIN admissions a ON s.hadm_id = a.hadm_id JOIN patients p ON s.subject_id = p.subject_id
