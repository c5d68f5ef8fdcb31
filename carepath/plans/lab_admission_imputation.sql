WITH l AS (SELECT DISTINCT labevent_id, subject_id, hadm_id, charttime FROM labevents),
cand AS (
  SELECT l.labevent_id, arg_max(a.hadm_id, (a.admittime, -a.hadm_id)) AS found
  FROM l JOIN admissions a ON l.subject_id = a.subject_id
   AND CAST(a.admittime AS DATE) <= CAST(l.charttime AS DATE)
   AND CAST(l.charttime AS DATE) <= CAST(a.dischtime AS DATE)
  WHERE l.hadm_id IS NULL AND a.dischtime IS NOT NULL
  GROUP BY l.labevent_id
)
SELECT l.labevent_id, l.subject_id, coalesce(l.hadm_id, cand.found) AS hadm_id,
  (l.hadm_id IS NULL AND cand.found IS NOT NULL) AS imputed
FROM l LEFT JOIN cand ON l.labevent_id = cand.labevent_id
