SELECT pharmacy_id, dose_val_rx,
  CASE WHEN regexp_full_match(regexp_replace(dose_val_rx, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(regexp_replace(dose_val_rx, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dose
FROM prescriptions
