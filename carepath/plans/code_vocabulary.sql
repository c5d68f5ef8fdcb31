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
istays AS (SELECT stay_id, intime, CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) AS L FROM iv WHERE CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) >= 74 AND CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) > 0),
inf AS (
  SELECT e.stay_id, e.itemid, e.orderid,
    CAST(floor(date_diff('microsecond', s.intime, e.starttime) / 3600000000.0) AS BIGINT) AS start,
    CAST(floor(date_diff('microsecond', s.intime, e.endtime) / 3600000000.0) AS BIGINT) AS stop, e.rate, e.amount, s.L
  FROM inputevents e JOIN istays s ON e.stay_id = s.stay_id
  WHERE e.stay_id IS NOT NULL AND e.itemid IS NOT NULL AND e.starttime IS NOT NULL AND e.endtime IS NOT NULL
    AND e.rate IS NOT NULL AND e.amount IS NOT NULL AND e.orderid IS NOT NULL
),
kept AS (
  SELECT stay_id, itemid, orderid, start, least(stop, L, 72) AS stop, rate, amount
  FROM inf WHERE stop > start AND start < L AND start <= 72 AND start >= 0
),
po AS (
  SELECT stay_id, itemid, orderid, CAST(start AS INTEGER) AS k, avg(stop) AS stop, avg(rate) AS rate, avg(amount) AS amount
  FROM kept WHERE start < 72 GROUP BY stay_id, itemid, orderid, start
),
kb AS (
  SELECT stay_id, itemid, k, avg(stop) / 1.0 AS stop_k, avg(rate) AS rate_k, avg(amount) AS amount_k
  FROM po GROUP BY stay_id, itemid, k
),
ipairs AS (SELECT DISTINCT stay_id, itemid FROM kb),
dense AS (
  SELECT p.stay_id, p.itemid, CAST(s.t AS INTEGER) AS t,
    last_value(kb.stop_k IGNORE NULLS) OVER w AS stop_c, last_value(kb.rate_k IGNORE NULLS) OVER w AS rate_c,
    last_value(kb.amount_k IGNORE NULLS) OVER w AS amount_c
  FROM ipairs p CROSS JOIN range(72) s(t)
  LEFT JOIN kb ON kb.stay_id = p.stay_id AND kb.itemid = p.itemid AND kb.k = s.t
  WINDOW w AS (PARTITION BY p.stay_id, p.itemid ORDER BY s.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
igrid AS (
  SELECT stay_id, itemid, t, CASE WHEN coalesce(stop_c - t > 0, false) THEN 1 ELSE 0 END AS signal,
    CAST(CASE WHEN coalesce(stop_c - t > 0, false) THEN coalesce(rate_c, 0.0) ELSE 0.0 END AS DOUBLE) AS rate,
    CAST(CASE WHEN coalesce(stop_c - t > 0, false) THEN coalesce(amount_c, 0.0) ELSE 0.0 END AS DOUBLE) AS amount
  FROM dense
),
labels AS (SELECT stay_id, CASE WHEN dod IS NOT NULL AND CAST(dod AS TIMESTAMP) BETWEEN intime AND outtime THEN 1 ELSE 0 END AS label
           FROM iv WHERE CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) >= 74 AND CAST(floor(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) > 0),
first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
), dx AS (
  SELECT d.*, CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END AS new_code,
         substr(CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_map ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = first_map.diagnosis_code
),
croots AS (SELECT dx.root FROM dx JOIN iv ON dx.hadm_id = iv.hadm_id WHERE dx.root IS NOT NULL)
SELECT 'CHART' AS domain, token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS id FROM (SELECT DISTINCT token FROM (SELECT CAST(itemid AS VARCHAR) AS token FROM grid) WHERE token IS NOT NULL)
UNION ALL SELECT 'CHART', '<PAD>', 0
UNION ALL
SELECT 'MEDS' AS domain, token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS id FROM (SELECT DISTINCT token FROM (SELECT CAST(itemid AS VARCHAR) AS token FROM igrid) WHERE token IS NOT NULL)
UNION ALL SELECT 'MEDS', '<PAD>', 0
UNION ALL
SELECT 'COND' AS domain, token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS id FROM (SELECT DISTINCT token FROM (SELECT root AS token FROM croots) WHERE token IS NOT NULL)
UNION ALL SELECT 'COND', '<PAD>', 0
UNION ALL
SELECT 'ETH' AS domain, token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS id FROM (SELECT DISTINCT token FROM (SELECT ethnicity AS token FROM iv) WHERE token IS NOT NULL)
UNION ALL SELECT 'ETH', '<PAD>', 0
UNION ALL
SELECT 'INS' AS domain, token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS id FROM (SELECT DISTINCT token FROM (SELECT insurance AS token FROM iv) WHERE token IS NOT NULL)
UNION ALL SELECT 'INS', '<PAD>', 0
UNION ALL SELECT 'GENDER', '<PAD>', 0
UNION ALL SELECT 'GENDER', 'M', 1
UNION ALL SELECT 'GENDER', 'F', 2
