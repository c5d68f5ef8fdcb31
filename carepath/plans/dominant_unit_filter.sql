WITH l AS (SELECT labevent_id, itemid, valuenum, valueuom FROM labevents WHERE valuenum IS NOT NULL),
u AS (SELECT itemid, valueuom, count(*) AS n FROM l GROUP BY itemid, valueuom),
it AS (SELECT itemid, count(*) AS units, sum(n) AS total, max(n) AS top_n, arg_max_null(valueuom, n) AS top_unit
       FROM u GROUP BY itemid)
SELECT l.labevent_id, l.itemid, l.valuenum, l.valueuom FROM l JOIN it ON l.itemid = it.itemid
WHERE NOT (it.units >= 2 AND it.top_n / it.total > 0.95) OR l.valueuom IS NOT DISTINCT FROM it.top_unit
