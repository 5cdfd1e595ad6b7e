WITH c AS (
  SELECT archive_url, "timestamp",
         CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS wall
  FROM captures)
SELECT archive_url, "timestamp", wall AT TIME ZONE 'UTC' AS dt_utc,
       timezone('Europe/Zurich', wall AT TIME ZONE 'UTC') AS dt_local
FROM c
