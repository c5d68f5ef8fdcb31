WITH stays AS (SELECT stay_id, intime, outtime FROM icustays WHERE outtime > intime),
days AS (
  SELECT stay_id, intime, outtime, unnest(range(0, 1 + (epoch_us(outtime) - epoch_us(intime) - 1) // 86400000000)) AS day
  FROM stays
),
spans AS (
  SELECT stay_id, day, epoch_us(intime) + day * 86400000000 AS a,
         least(epoch_us(outtime), epoch_us(intime) + (day + 1) * 86400000000) AS b
  FROM days
),
given AS (
  SELECT stay_id, amount, epoch_us(starttime) AS s, epoch_us(endtime) AS e FROM inputevents WHERE amountuom = 'mL'
),
intake AS (
  SELECT stay_id, day, sum(CASE WHEN e > s THEN amount * greatest(0, least(b, e) - greatest(a, s)) / (e - s)
                                WHEN s >= a AND s < b THEN amount ELSE 0 END) AS ml
  FROM spans JOIN given USING (stay_id) GROUP BY ALL
),
output AS (
  SELECT stay_id, day, sum(value) AS ml
  FROM spans JOIN (SELECT DISTINCT * FROM outputevents WHERE valueuom = 'mL') o USING (stay_id)
  WHERE epoch_us(charttime) >= a AND epoch_us(charttime) < b GROUP BY ALL
),
sums AS (
  SELECT stay_id, CAST(day AS INTEGER) AS day, coalesce(i.ml, 0) AS intake_ml, coalesce(o.ml, 0) AS output_ml
  FROM spans LEFT JOIN intake i USING (stay_id, day) LEFT JOIN output o USING (stay_id, day)
)
SELECT *, intake_ml - output_ml AS balance_ml,
       sum(intake_ml - output_ml) OVER (PARTITION BY stay_id ORDER BY day) AS cumulative_ml
FROM sums
