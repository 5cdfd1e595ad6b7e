SELECT c.url, substr(c."timestamp", 1, 4) || '-' || substr(c."timestamp", 5, 2) AS month,
       CAST(count(*) AS BIGINT) AS captures,
       CAST(count(*) FILTER (WHERE coalesce(c.statuscode, '200') = '200') AS BIGINT) AS ok_captures,
       CAST(count(DISTINCT c.digest) AS BIGINT) AS digests
FROM captures c JOIN tracked_pages t ON c.url = t.url
WHERE regexp_full_match(c."timestamp", '[0-9]{14}') AND try_strptime(c."timestamp", '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY 1, 2
