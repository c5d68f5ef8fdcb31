SELECT a.hadm_id, a.subject_id,
  CAST(floor(date_diff('microsecond', make_timestamp(p.anchor_year, 1, 1, 0, 0, 0), a.admittime) / 86400000000.0) AS BIGINT) AS admit_days,
  CASE WHEN TRY_CAST(substr(p.anchor_year_group, 1, 4) AS INTEGER) BETWEEN 2008 AND 2017
        AND TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER) BETWEEN 2010 AND 2019
       THEN CAST(TRY_CAST(substr(p.anchor_year_group, 1, 4) AS INTEGER) - 2008 AS INTEGER) END AS year_offset
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
