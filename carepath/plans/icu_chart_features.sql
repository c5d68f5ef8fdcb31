WITH iv AS (
  SELECT s.stay_id, s.intime
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
),
ce AS (
  SELECT DISTINCT c.stay_id, c.itemid, c.charttime, c.valuenum, c.valueuom, iv.intime
  FROM chartevents c JOIN iv ON c.stay_id = iv.stay_id
  WHERE c.valuenum IS NOT NULL AND c.valueuom IS NOT NULL
),
uc AS (SELECT itemid, valueuom, count(*) AS n FROM ce GROUP BY itemid, valueuom),
ud AS (SELECT itemid, count(*) AS units, sum(n) AS total, max(n) AS top_n, arg_max_null(valueuom, n) AS top_unit
       FROM uc GROUP BY itemid)
SELECT ce.stay_id, ce.itemid, ce.charttime, ce.valuenum, ce.valueuom, ce.charttime - ce.intime AS event_time_from_admit
FROM ce JOIN ud ON ce.itemid = ud.itemid
WHERE NOT (ud.units >= 2 AND ud.top_n / ud.total > 0.95) OR ce.valueuom IS NOT DISTINCT FROM ud.top_unit
