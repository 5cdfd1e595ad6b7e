WITH r AS (
  SELECT run_id, started_at, finished_at, coalesce(start_date, '20210101') || '000000' AS lo,
         coalesce(end_date, '20251231') || '235959' AS hi, coalesce(sampling, 'monthly') AS sampling
  FROM collection_runs),
c AS (
  SELECT DISTINCT url, "timestamp" AS ts, archive_url FROM captures
  WHERE url IN (SELECT url FROM tracked_pages) AND (statuscode = '200' OR statuscode IS NULL)
    AND regexp_full_match("timestamp", '[0-9]{14}') AND try_strptime("timestamp", '%Y%m%d%H%M%S') IS NOT NULL),
k AS (
  SELECT r.*, c.*, CASE sampling WHEN 'yearly' THEN ts[1:4] WHEN 'quarterly' THEN ts[1:4] || (ts[5:6]::INT + 2) // 3
                                 WHEN 'monthly' THEN ts[1:6] ELSE ts || archive_url END AS period
  FROM c JOIN r ON ts BETWEEN lo AND hi),
w AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY run_id, url, period ORDER BY ts, archive_url) = 1),
b AS (
  SELECT run_id, w.archive_url, arg_max(html, f.fetched_at) FILTER (WHERE status = 200 AND html <> '') AS html
  FROM (SELECT DISTINCT run_id, archive_url, started_at, finished_at FROM w) w
  JOIN fetches f ON f.archive_url = w.archive_url AND fetched_at BETWEEN started_at AND finished_at
  GROUP BY run_id, w.archive_url)
SELECT w.run_id, url, ts AS "timestamp", w.archive_url,
       CASE WHEN html IS NOT NULL THEN 'ok' WHEN b.run_id IS NOT NULL THEN 'failed' ELSE 'not fetched' END AS outcome, html
FROM w LEFT JOIN b USING (run_id, archive_url)
