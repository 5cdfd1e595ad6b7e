WITH r AS (
  SELECT path, strftime(timezone('Europe/Zurich', try_strptime("timestamp", '%Y%m%d%H%M%S') AT TIME ZONE 'UTC'), '%Y-%m-%d') AS d
  FROM snapshot_texts
  WHERE text IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{14}'))
SELECT CAST(count(*) AS BIGINT) AS snapshots, CAST(count(DISTINCT path) AS BIGINT) AS paths,
       min(d) AS first_date, max(d) AS last_date
FROM r
