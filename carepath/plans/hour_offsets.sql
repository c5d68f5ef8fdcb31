SELECT c.stay_id, c.itemid, c.charttime,
  CAST(floor(date_diff('microsecond', s.intime, c.charttime) / 3600000000.0) AS BIGINT) AS hour,
  CAST(floor(date_diff('microsecond', s.intime, s.outtime) / 3600000000.0) AS BIGINT) AS stay_hours
FROM chartevents c JOIN icustays s ON c.stay_id = s.stay_id
