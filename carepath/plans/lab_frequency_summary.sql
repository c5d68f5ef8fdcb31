WITH c AS (SELECT * FROM labevents WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL)
SELECT itemid, count(*) AS total_count, count(*) / count(DISTINCT hadm_id) AS mean_frequency,
  count(*) FILTER (WHERE valuenum = 0) AS missing_count,
  100.0 * count(*) FILTER (WHERE valuenum = 0) / count(*) AS missing_pct
FROM c GROUP BY itemid
