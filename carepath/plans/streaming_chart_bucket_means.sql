WITH e AS (
  SELECT c.stay_id, c.itemid, c.valuenum,
    CAST(floor(date_diff('microsecond', s.intime, c.charttime) / 3600000000.0) AS BIGINT) AS hour
  FROM chartevents c JOIN icustays s ON c.stay_id = s.stay_id WHERE c.valuenum IS NOT NULL
)
SELECT stay_id, itemid, hour, count(*) AS n, avg(valuenum) AS mean_value FROM e WHERE hour >= 0
GROUP BY stay_id, itemid, hour
