WITH c AS (
  SELECT c.url, CAST(substr(c."timestamp", 1, 4) AS INTEGER) AS year, c.digest,
         CASE WHEN c.statuscode IS NULL THEN '2'
              WHEN regexp_full_match(c.statuscode, '[2-5][0-9][0-9]') THEN substr(c.statuscode, 1, 1)
              ELSE 'other' END AS cls
  FROM captures c JOIN tracked_pages t ON c.url = t.url
  WHERE regexp_full_match(c."timestamp", '[0-9]{14}') AND try_strptime(c."timestamp", '%Y%m%d%H%M%S') IS NOT NULL)
SELECT url, year, CAST(count(*) AS BIGINT) AS captures,
       CAST(count(*) FILTER (WHERE cls = '2') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE cls = '3') AS BIGINT) AS redirects,
       CAST(count(*) FILTER (WHERE cls = '4') AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE cls = '5') AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE cls = 'other') AS BIGINT) AS other,
       CAST(count(DISTINCT digest) AS BIGINT) AS digests
FROM c
GROUP BY url, year
