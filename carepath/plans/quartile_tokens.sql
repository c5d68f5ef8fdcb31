WITH v AS (SELECT labevent_id, itemid, valuenum FROM labevents WHERE valuenum IS NOT NULL AND valuenum <> 0),
q AS (SELECT itemid, list_sort(list_distinct(quantile_cont(valuenum, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e
      FROM v GROUP BY itemid),
qt AS (
  SELECT v.labevent_id, v.itemid, v.valuenum,
    CASE WHEN len(q.e) = 1 THEN 'dyn_' || CAST(v.itemid AS VARCHAR)
         ELSE CAST(v.itemid AS VARCHAR) || '_' ||
              CAST(len(list_filter(list_slice(q.e, 2, len(q.e) - 1), lambda x: x < v.valuenum)) AS VARCHAR) END AS token
  FROM v JOIN q ON v.itemid = q.itemid
)
SELECT labevent_id, itemid, valuenum, token FROM qt
