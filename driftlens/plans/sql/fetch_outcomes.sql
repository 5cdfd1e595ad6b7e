WITH latest AS (
  SELECT archive_url, status, html,
         row_number() OVER (PARTITION BY archive_url ORDER BY fetched_at DESC) AS rn
  FROM fetches),
totals AS (
  SELECT archive_url, CAST(count(*) AS BIGINT) AS attempts,
         CAST(count(*) FILTER (WHERE status = 200 AND html IS NOT NULL AND html <> '') AS BIGINT) AS ok_attempts,
         min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
  FROM fetches GROUP BY archive_url)
SELECT t.archive_url, t.attempts, l.status AS last_status,
       CASE WHEN l.status = 200 AND l.html IS NOT NULL AND l.html <> '' THEN 'ok'
            WHEN l.status = 200 THEN 'empty'
            WHEN l.status IS NULL THEN 'no answer'
            ELSE 'http ' || CAST(l.status AS VARCHAR) END AS outcome,
       t.ok_attempts, t.first_fetched, t.last_fetched
FROM totals t JOIN latest l ON l.archive_url = t.archive_url AND l.rn = 1
