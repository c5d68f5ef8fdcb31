WITH u AS (
  SELECT itemid, valueuom, count(*) AS n FROM labevents WHERE valuenum IS NOT NULL GROUP BY itemid, valueuom
),
s AS (
  SELECT u.*, n / sum(n) OVER (PARTITION BY itemid) AS share, count(*) OVER (PARTITION BY itemid) AS units FROM u
),
m AS (SELECT itemid, max(share) AS top_share, max(units) AS units FROM s GROUP BY itemid)
SELECT s.itemid, s.valueuom, s.n, s.share, m.top_share
FROM s JOIN m ON s.itemid = m.itemid
WHERE m.units >= 2 AND m.top_share <= 0.95
