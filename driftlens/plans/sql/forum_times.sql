WITH r AS (
  SELECT 'post' AS type, id, created_utc FROM forum_posts
  UNION ALL
  SELECT 'comment', id, created_utc FROM forum_comments),
w AS (
  SELECT type, id, created_utc,
         CASE WHEN created_utc IS NOT NULL AND NOT isnan(created_utc)
              THEN make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) END AS utc
  FROM r)
SELECT type, id, created_utc, utc AS created_dt_utc,
       timezone('Europe/Zurich', utc AT TIME ZONE 'UTC') AS created_dt_ch
FROM w
