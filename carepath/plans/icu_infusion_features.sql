WITH iv AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
)
SELECT e.stay_id, e.itemid, e.orderid, e.starttime, e.endtime, e.rate, e.amount,
  CAST(floor(date_diff('microsecond', iv.intime, e.starttime) / 3600000000.0) AS BIGINT) AS start_hours_from_admit,
  CAST(floor(date_diff('microsecond', iv.intime, e.endtime) / 3600000000.0) AS BIGINT) AS stop_hours_from_admit
FROM inputevents e JOIN iv ON e.stay_id = iv.stay_id
WHERE e.stay_id IS NOT NULL AND e.itemid IS NOT NULL AND e.starttime IS NOT NULL AND e.endtime IS NOT NULL
  AND e.rate IS NOT NULL AND e.amount IS NOT NULL AND e.orderid IS NOT NULL
