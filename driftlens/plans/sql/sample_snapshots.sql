SELECT path, period, "timestamp", archive_url
FROM (
  SELECT t.path, substr(c."timestamp", 1, 6) AS period, c."timestamp", c.archive_url,
         row_number() OVER (PARTITION BY t.path, substr(c."timestamp", 1, 6) ORDER BY c."timestamp", c.archive_url) AS rn
  FROM captures c JOIN tracked_pages t ON c.url = t.url
  WHERE regexp_full_match(c."timestamp", '[0-9]{14}')
    AND c."timestamp" BETWEEN '20210101000000' AND '20251231235959'
    AND coalesce(c.statuscode, '200') = '200')
WHERE rn = 1
