WITH s AS (
  SELECT *, CASE WHEN trim(regexp_replace(path, '[^A-Za-z0-9-]+', '-', 'g'), '-') = '' THEN 'home'
                 ELSE trim(regexp_replace(path, '[^A-Za-z0-9-]+', '-', 'g'), '-') END AS slug
  FROM snapshot_texts WHERE text IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{14}')),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY slug, "timestamp" ORDER BY collected_at DESC, text DESC) AS rn FROM s)
  WHERE rn = 1),
p AS (
  SELECT slug, lag(path) OVER w AS path, lag("timestamp") OVER w AS from_ts, "timestamp" AS to_ts,
         lag(archive_url) OVER w AS from_url, archive_url AS to_url
  FROM v WINDOW w AS (PARTITION BY slug ORDER BY "timestamp"))
SELECT slug, path, from_ts, to_ts, from_url, to_url FROM p WHERE from_ts IS NOT NULL
