WITH c AS (
  SELECT c.url, c.archive_url, min(c."timestamp") AS ts, substr(c."timestamp", 1, 4) || '-' || substr(c."timestamp", 5, 2) AS month
  FROM captures c JOIN tracked_pages t ON c.url = t.url
  WHERE regexp_full_match(c."timestamp", '[0-9]{14}') AND try_strptime(c."timestamp", '%Y%m%d%H%M%S') IS NOT NULL
    AND c."timestamp" BETWEEN '20210101000000' AND '20251231235959' AND coalesce(c.statuscode, '200') = '200'
  GROUP BY c.url, c.archive_url, month),
f AS (
  SELECT c.url, c.month, c.archive_url, c.ts, count(f.archive_url) AS tries,
         coalesce(bool_or(f.status = 200 AND f.html <> ''), false) AS good
  FROM c LEFT JOIN fetches f ON f.archive_url = c.archive_url GROUP BY ALL)
SELECT url, month, count(*) AS captures, sum(tries)::BIGINT AS attempts,
       arg_min(archive_url, (ts, archive_url)) FILTER (WHERE tries < 3) AS next_url
FROM f GROUP BY url, month HAVING NOT bool_or(good)
