WITH iv AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id
  JOIN admissions a ON s.hadm_id = a.hadm_id
  WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
),
mort AS (SELECT stay_id, intime FROM iv),
ce AS (
  SELECT DISTINCT c.stay_id, c.itemid, c.charttime, c.valuenum, c.valueuom, m.intime
  FROM chartevents c JOIN mort m ON c.stay_id = m.stay_id
  WHERE c.valuenum IS NOT NULL AND c.valueuom IS NOT NULL
),
uc AS (SELECT itemid, valueuom, count(*) AS n FROM ce GROUP BY itemid, valueuom),
ud AS (SELECT itemid, count(*) AS units, sum(n) AS total, max(n) AS top_n, arg_max_null(valueuom, n) AS top_unit
       FROM uc GROUP BY itemid),
chart AS (
  SELECT ce.* FROM ce JOIN ud ON ce.itemid = ud.itemid
  WHERE NOT (ud.units >= 2 AND ud.top_n / ud.total > 0.95) OR ce.valueuom IS NOT DISTINCT FROM ud.top_unit
),
stays AS (SELECT stay_id, CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) AS L, CASE WHEN dod IS NOT NULL AND CAST(dod AS TIMESTAMP) BETWEEN intime AND outtime THEN 1 ELSE 0 END AS label FROM iv WHERE CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) >= 74 AND CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) > 0),
ev AS (
  SELECT chart.stay_id, chart.itemid, stays.label, stays.L, CAST(floor(date_diff('microsecond', chart.intime, chart.charttime) / 3600000000.0) AS BIGINT) AS h, chart.valuenum
  FROM chart JOIN stays ON chart.stay_id = stays.stay_id
),
w AS (
  SELECT stay_id, itemid, label, CAST(floor(h / 1) AS INTEGER) AS t, valuenum
  FROM ev WHERE h >= 0 AND h < L AND h >= 0
),
obs AS (SELECT stay_id, itemid, label, t, avg(valuenum) AS value FROM w WHERE t < 72 GROUP BY stay_id, itemid, label, t),
pairs AS (SELECT DISTINCT stay_id, itemid, label FROM obs),
grid AS (
  SELECT p.stay_id, p.itemid, CAST(s.t AS INTEGER) AS t,
         CASE WHEN o.value IS NULL THEN 0 ELSE 1 END AS signal,
         coalesce(o.value, 0.0) AS value, p.label
  FROM pairs p CROSS JOIN range(72) s(t)
  LEFT JOIN obs o ON o.stay_id = p.stay_id AND o.itemid = p.itemid AND o.t = s.t
),
per_pair AS (SELECT itemid, stay_id, sum(signal) AS obs FROM grid GROUP BY itemid, stay_id)
SELECT itemid, count(*) AS stays, count(*) / (SELECT count(*) FROM stays) AS coverage, avg(obs) AS mean_buckets
FROM per_pair GROUP BY itemid
