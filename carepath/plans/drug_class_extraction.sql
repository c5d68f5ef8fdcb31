SELECT line_no, productndc,
  CASE WHEN pharm_classes IS NULL THEN NULL
       ELSE list_filter(string_split(pharm_classes, ','), lambda x: contains(x, '[EPC]')) END AS epc
FROM ndc_map
