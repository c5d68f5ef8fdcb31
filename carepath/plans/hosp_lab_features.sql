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
       FROM uc GROUP BY itemid)
SELECT j.subject_id, j.hadm_id, j.itemid, j.charttime, j.valuenum, j.valueuom, j.lab_time_from_admit
FROM j JOIN ud ON j.itemid = ud.itemid
WHERE NOT (ud.units >= 2 AND ud.top_n / ud.total > 0.95) OR j.valueuom IS NOT DISTINCT FROM ud.top_unit
