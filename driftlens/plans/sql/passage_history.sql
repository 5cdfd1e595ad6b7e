WITH s AS (
  SELECT *, CASE WHEN instr(archive_url, '/' || "timestamp" || '/') > 0
                 THEN substr(archive_url, instr(archive_url, '/' || "timestamp" || '/') + length("timestamp") + 2)
                 ELSE archive_url END AS page
  FROM snapshot_texts WHERE text IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{14}')),
v AS (
  SELECT page, "timestamp" AS ts, text, row_number() OVER p AS n, lead("timestamp") OVER p AS next_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY page, "timestamp" ORDER BY collected_at DESC, text DESC) AS rn FROM s)
  WHERE rn = 1 WINDOW p AS (PARTITION BY page ORDER BY "timestamp")),
l AS (
  SELECT page, ts, n, next_ts,
         unnest(regexp_split_to_array(text, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]')) AS line
  FROM v),
h AS (
  SELECT DISTINCT page, ts, n, next_ts, regexp_replace(
    trim(regexp_replace(line, '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')),
    '^\[[A-Z0-9_]+\] ?', '') AS passage
  FROM l WHERE NOT starts_with(line, '[SOURCE]')),
r AS (
  SELECT *, lag(n) OVER (PARTITION BY page, passage ORDER BY n) AS before FROM h WHERE length(passage) > 20)
SELECT page, passage, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS versions, arg_max_null(next_ts, ts) AS gone_ts,
       count(*) FILTER (WHERE before < n - 1) AS returns
FROM r GROUP BY page, passage
