WITH c AS (SELECT DISTINCT * FROM chartevents WHERE valuenum IS NOT NULL AND valueuom IS NOT NULL)
SELECT itemid, count(*) AS total_count, count(*) / count(DISTINCT stay_id) AS mean_frequency,
  count(*) FILTER (WHERE valuenum = 0) AS missing_count,
  100.0 * count(*) FILTER (WHERE valuenum = 0) / count(*) AS missing_pct
FROM c GROUP BY itemid
