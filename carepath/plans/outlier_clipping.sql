WITH c AS (SELECT stay_id, itemid, charttime, valuenum FROM chartevents WHERE valuenum IS NOT NULL),
b AS (SELECT itemid, quantile_cont(CAST(valuenum AS DOUBLE), 0.0) AS lo, quantile_cont(CAST(valuenum AS DOUBLE), 0.98) AS hi
      FROM c GROUP BY itemid)
SELECT c.stay_id, c.itemid, c.charttime, c.valuenum, least(greatest(c.valuenum, b.lo), b.hi) AS value
FROM c JOIN b ON c.itemid = b.itemid
