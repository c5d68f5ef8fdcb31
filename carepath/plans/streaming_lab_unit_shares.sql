WITH u AS (
  SELECT itemid, valueuom, count(*) AS n FROM labevents WHERE valuenum IS NOT NULL GROUP BY itemid, valueuom
),
s AS (
  SELECT u.*, n / sum(n) OVER (PARTITION BY itemid) AS share, count(*) OVER (PARTITION BY itemid) AS units,
    max(n) OVER (PARTITION BY itemid) AS top_n FROM u
)
SELECT itemid, valueuom, n, share, (units >= 2 AND share > 0.95 AND n = top_n) AS dominant FROM s
