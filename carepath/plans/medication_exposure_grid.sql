WITH hv AS (
  SELECT a.hadm_id, a.admittime, a.dischtime
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
v AS (SELECT hadm_id, admittime, CAST(floor(date_diff('microsecond', admittime, dischtime) / 3600000000.0) AS BIGINT) AS L FROM hv),
rx AS (
  SELECT r.hadm_id,
    replace(regexp_replace(lower(coalesce(r.drug, '')), '^\s+|\s+$', '', 'g'), ' ', '_') AS drug_name,
    CASE WHEN regexp_full_match(regexp_replace(r.dose_val_rx, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(r.dose_val_rx, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dose,
    CAST(floor(date_diff('microsecond', v.admittime, r.starttime) / 3600000000.0) AS BIGINT) AS start,
    CAST(floor(date_diff('microsecond', v.admittime, r.stoptime) / 3600000000.0) AS BIGINT) AS stop, v.L
  FROM prescriptions r JOIN v ON r.hadm_id = v.hadm_id WHERE v.L >= 72
),
iv AS (
  SELECT hadm_id, drug_name, dose, start, least(stop, L, 72) AS stop
  FROM rx WHERE stop IS NOT NULL AND stop > start AND start < L AND start <= 72
),
kb AS (
  SELECT hadm_id, drug_name, CAST(floor(start / 2) AS INTEGER) AS k, max(stop) / 2.0 AS stop_k, avg(dose) AS dose_k
  FROM iv WHERE floor(start / 2) >= 0 AND floor(start / 2) < 36 GROUP BY hadm_id, drug_name, floor(start / 2)
),
pairs AS (SELECT DISTINCT hadm_id, drug_name FROM kb),
dense AS (
  SELECT p.hadm_id, p.drug_name, CAST(s.t AS INTEGER) AS t,
    last_value(kb.stop_k IGNORE NULLS) OVER w AS stop_c, last_value(kb.dose_k IGNORE NULLS) OVER w AS dose_c
  FROM pairs p CROSS JOIN range(36) s(t)
  LEFT JOIN kb ON kb.hadm_id = p.hadm_id AND kb.drug_name = p.drug_name AND kb.k = s.t
  WINDOW w AS (PARTITION BY p.hadm_id, p.drug_name ORDER BY s.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT hadm_id, drug_name, t, CASE WHEN coalesce(stop_c - t > 0, false) THEN 1 ELSE 0 END AS signal,
  CAST(CASE WHEN coalesce(stop_c - t > 0, false) THEN coalesce(dose_c, -1.0) ELSE 0.0 END AS DOUBLE) AS value
FROM dense
