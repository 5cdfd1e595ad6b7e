WITH scan AS (
  SELECT c.archive_url, min(t.path) AS path, min(c."timestamp") AS "timestamp"
  FROM captures c JOIN tracked_pages t ON c.url = t.url
  WHERE regexp_full_match(c."timestamp", '[0-9]{14}')
    AND c."timestamp" BETWEEN '20210101000000' AND '20251231235959'
    AND coalesce(c.statuscode, '200') = '200'
  GROUP BY c.archive_url),
good AS (
  SELECT archive_url, html, row_number() OVER (PARTITION BY archive_url ORDER BY fetched_at DESC) AS rn
  FROM fetches WHERE status = 200 AND html IS NOT NULL AND html <> ''),
latest AS (
  SELECT archive_url, status, html, row_number() OVER (PARTITION BY archive_url ORDER BY fetched_at DESC) AS rn
  FROM fetches)
SELECT s.archive_url, s.path, s."timestamp", g.archive_url IS NOT NULL AS ok,
       CASE WHEN g.archive_url IS NOT NULL THEN NULL
            WHEN l.archive_url IS NULL THEN 'not fetched'
            WHEN l.status IS NULL THEN 'no answer'
            WHEN l.status = 200 THEN 'empty body'
            ELSE 'http ' || CAST(l.status AS VARCHAR) END AS reason,
       g.html
FROM scan s
LEFT JOIN good g ON g.archive_url = s.archive_url AND g.rn = 1
LEFT JOIN latest l ON l.archive_url = s.archive_url AND l.rn = 1
