WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
l AS (
  SELECT labevent_id, subject_id, hadm_id, itemid, charttime, valuenum, valueuom FROM labevents
  WHERE valuenum IS NOT NULL AND subject_id IN (SELECT subject_id FROM hv)
),
need AS (SELECT DISTINCT subject_id, CAST(charttime AS DATE) AS d FROM l WHERE hadm_id IS NULL),
found AS (
  SELECT n.subject_id, n.d, arg_max(a.hadm_id, (a.admittime, -a.hadm_id)) AS hadm_id
  FROM need n JOIN admissions a ON n.subject_id = a.subject_id
   AND CAST(a.admittime AS DATE) <= n.d AND n.d <= CAST(a.dischtime AS DATE)
  WHERE a.dischtime IS NOT NULL GROUP BY n.subject_id, n.d
),
fixed AS (
  SELECT l.labevent_id, l.subject_id, coalesce(l.hadm_id, f.hadm_id) AS hadm_id, l.itemid, l.charttime,
         l.valuenum, l.valueuom
  FROM l LEFT JOIN found f ON l.hadm_id IS NULL AND f.subject_id = l.subject_id AND f.d = CAST(l.charttime AS DATE)
),
j AS (
  SELECT fixed.*, fixed.charttime - hv.admittime AS lab_time_from_admit
  FROM fixed JOIN hv ON fixed.hadm_id = hv.hadm_id
),
uc AS (SELECT itemid, valueuom, count(*) AS n FROM j GROUP BY itemid, valueuom),
ud AS (SELECT itemid, count(*) AS units, sum(n) AS total, max(n) AS top_n, arg_max_null(valueuom, n) AS top_unit
       FROM uc GROUP BY itemid),
kept AS (
  SELECT j.* FROM j JOIN ud ON j.itemid = ud.itemid
  WHERE NOT (ud.units >= 2 AND ud.top_n / ud.total > 0.95) OR j.valueuom IS NOT DISTINCT FROM ud.top_unit
),
first_map AS (
  SELECT diagnosis_code, arg_min(icd10cm, line_no) AS icd10 FROM icd_map GROUP BY diagnosis_code
), dx AS (
  SELECT d.*, CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END AS new_code,
         substr(CASE WHEN d.icd_version = 9 THEN first_map.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN first_map ON d.icd_version = 9 AND substr(d.icd_code, 1, 3) = first_map.diagnosis_code
),
v AS (SELECT labevent_id, itemid, valuenum FROM labevents WHERE valuenum IS NOT NULL AND valuenum <> 0),
q AS (SELECT itemid, list_sort(list_distinct(quantile_cont(valuenum, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e
      FROM v GROUP BY itemid),
qt AS (
  SELECT v.labevent_id, v.itemid, v.valuenum,
    CASE WHEN len(q.e) = 1 THEN 'dyn_' || CAST(v.itemid AS VARCHAR)
         ELSE CAST(v.itemid AS VARCHAR) || '_' ||
              CAST(len(list_filter(list_slice(q.e, 2, len(q.e) - 1), lambda x: x < v.valuenum)) AS VARCHAR) END AS token
  FROM v JOIN q ON v.itemid = q.itemid
),
allt AS (
  SELECT 'PAD' AS token, 0 AS g, 0 AS sub, 'special' AS token_group
  UNION ALL SELECT 'CLS', 0, 1, 'special'
  UNION ALL SELECT 'SEP', 0, 2, 'special'
  UNION ALL SELECT DISTINCT root, 1, 0, 'diag' FROM dx WHERE root IS NOT NULL
  UNION ALL SELECT DISTINCT token, 2, 0, 'value' FROM qt
  UNION ALL SELECT 'UNK', 3, 0, 'special'
),
vocab AS (SELECT token, CAST(row_number() OVER (ORDER BY g, sub, token) - 1 AS INTEGER) AS id FROM allt),
visits AS (
  SELECT a.hadm_id, a.admittime, p.gender, a.race AS ethnicity, a.insurance,
    CASE WHEN p.dod IS NOT NULL AND CAST(p.dod AS TIMESTAMP) BETWEEN a.admittime AND a.dischtime THEN 1 ELSE 0 END AS label
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
    AND CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 3600000000.0) AS BIGINT) >= 72
),
roots AS (
  SELECT dx.hadm_id, list_sort(list_distinct(list(vocab.id))) AS ids
  FROM dx JOIN vocab ON dx.root = vocab.token
  WHERE dx.root IS NOT NULL AND dx.hadm_id IN (SELECT hadm_id FROM visits) GROUP BY dx.hadm_id
),
lt AS (
  SELECT k.hadm_id, CAST(floor(CAST(floor(date_diff('microsecond', v.admittime, k.charttime) / 3600000000.0) AS BIGINT) / 24) AS INTEGER) AS b, vocab.id
  FROM kept k JOIN visits v ON k.hadm_id = v.hadm_id
  JOIN qt ON k.labevent_id = qt.labevent_id JOIN vocab ON qt.token = vocab.token
  WHERE CAST(floor(date_diff('microsecond', v.admittime, k.charttime) / 3600000000.0) AS BIGINT) >= 0 AND CAST(floor(date_diff('microsecond', v.admittime, k.charttime) / 3600000000.0) AS BIGINT) < 72
),
bk AS (SELECT hadm_id, b, list_sort(list_distinct(list(id))) AS ids FROM lt GROUP BY hadm_id, b),
seqs AS (
  SELECT v.hadm_id, v.label, v.gender, v.ethnicity, v.insurance,
    [1] || coalesce(r.ids, CAST([] AS INTEGER[])) || [2]
        || coalesce(b0.ids, CAST([] AS INTEGER[])) || [2]
        || coalesce(b1.ids, CAST([] AS INTEGER[])) || [2]
        || coalesce(b2.ids, CAST([] AS INTEGER[])) || [2] AS s
  FROM visits v LEFT JOIN roots r ON r.hadm_id = v.hadm_id
  LEFT JOIN bk b0 ON b0.hadm_id = v.hadm_id AND b0.b = 0
  LEFT JOIN bk b1 ON b1.hadm_id = v.hadm_id AND b1.b = 1
  LEFT JOIN bk b2 ON b2.hadm_id = v.hadm_id AND b2.b = 2
),
kept_seqs AS (SELECT *, list_resize(s, 512, 0) AS pad FROM seqs WHERE len(s) < 512)
SELECT dimension, value, count(*) AS samples FROM (
  SELECT 'label' AS dimension, CAST(label AS VARCHAR) AS value FROM kept_seqs
  UNION ALL SELECT 'gender', gender FROM kept_seqs
  UNION ALL SELECT 'ethnicity', ethnicity FROM kept_seqs
  UNION ALL SELECT 'insurance', insurance FROM kept_seqs
) GROUP BY dimension, value
