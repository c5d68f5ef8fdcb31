WITH hv AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0) AS BIGINT) AS los_days
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
),
hr AS (SELECT * FROM hv WHERE hospital_expire_flag IS DISTINCT FROM 1 ),
hit AS (
  SELECT DISTINCT x.hadm_id FROM hr x JOIN hr y
    ON x.subject_id = y.subject_id AND y.hadm_id <> x.hadm_id
   AND y.admittime > x.dischtime AND y.admittime <= x.dischtime + INTERVAL 30 DAY
),
c AS (SELECT hr.*, CASE WHEN hadm_id IN (SELECT hadm_id FROM hit) THEN 1 ELSE 0 END AS label FROM hr),
mx AS (SELECT subject_id, max(year(dischtime)) AS max_year FROM c GROUP BY subject_id)
SELECT c.hadm_id, c.subject_id,
  CAST(p.anchor_year + 2019 - TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER) AS INTEGER) AS min_valid_year,
  CASE WHEN TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER) IS NULL THEN NULL
       ELSE year(c.dischtime + INTERVAL 30 DAY) > mx.max_year
        AND year(c.dischtime + INTERVAL 30 DAY) > p.anchor_year + 2019 - TRY_CAST(right(p.anchor_year_group, 4) AS INTEGER)
  END AS censored
FROM c JOIN mx ON c.subject_id = mx.subject_id JOIN patients p ON c.subject_id = p.subject_id
WHERE c.label = 0
