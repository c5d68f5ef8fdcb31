WITH s AS (SELECT stay_id, intime, outtime FROM icustays),
c AS (
  SELECT s.stay_id,
    count(*) FILTER (WHERE coalesce(c.charttime >= s.intime AND c.charttime < s.outtime, false)) AS chart_in,
    count(*) FILTER (WHERE NOT coalesce(c.charttime >= s.intime AND c.charttime < s.outtime, false)) AS chart_out,
    count(*) FILTER (WHERE coalesce(date_diff('microsecond', c.charttime, c.storetime) > 86400000000, false)) AS late_store
  FROM chartevents c JOIN s ON c.stay_id = s.stay_id GROUP BY s.stay_id
),
i AS (
  SELECT s.stay_id,
    count(*) FILTER (WHERE coalesce(i.starttime >= s.intime AND i.starttime < s.outtime, false)) AS input_in,
    count(*) FILTER (WHERE NOT coalesce(i.starttime >= s.intime AND i.starttime < s.outtime, false)) AS input_out
  FROM inputevents i JOIN s ON i.stay_id = s.stay_id GROUP BY s.stay_id
)
SELECT s.stay_id, coalesce(chart_in, 0) AS chart_in, coalesce(chart_out, 0) AS chart_out,
  coalesce(input_in, 0) AS input_in, coalesce(input_out, 0) AS input_out, coalesce(late_store, 0) AS late_store
FROM s LEFT JOIN c ON s.stay_id = c.stay_id LEFT JOIN i ON s.stay_id = i.stay_id
