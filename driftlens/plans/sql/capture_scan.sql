SELECT t.path, c.url, c."timestamp", c.archive_url
FROM captures c JOIN tracked_pages t ON c.url = t.url
WHERE regexp_full_match(c."timestamp", '[0-9]{14}')
  AND c."timestamp" BETWEEN '20210101000000' AND '20251231235959'
  AND coalesce(c.statuscode, '200') = '200'
