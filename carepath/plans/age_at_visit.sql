SELECT s.stay_id, s.subject_id,
  CAST(CASE WHEN year(s.intime) - (p.anchor_year - p.anchor_age) < 0 THEN 90
            ELSE year(s.intime) - (p.anchor_year - p.anchor_age) END AS INTEGER) AS age
FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
