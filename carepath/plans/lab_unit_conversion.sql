WITH labs AS (SELECT labevent_id, itemid, valuenum, valueuom FROM labevents WHERE valuenum IS NOT NULL),
main AS (
  SELECT itemid, valueuom AS main FROM labs WHERE valueuom IS NOT NULL
  GROUP BY itemid, valueuom
  QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY count(*) DESC, valueuom) = 1
)
SELECT labevent_id, itemid, valuenum, valueuom,
       CASE WHEN valueuom = main THEN valuenum ELSE valuenum * factor END AS value,
       CASE WHEN valueuom = main OR factor IS NOT NULL THEN main END AS unit,
       coalesce(valueuom <> main AND factor IS NOT NULL, false) AS converted
FROM labs LEFT JOIN main USING (itemid)
LEFT JOIN (SELECT itemid AS i, from_unit, to_unit, factor FROM lab_unit_factors) f
  ON i = itemid AND from_unit = valueuom AND to_unit = main
