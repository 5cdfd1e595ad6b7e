WITH l AS (SELECT url, CAST(count(*) AS BIGINT) AS times_listed, min(added_at) AS first_added FROM watchlist GROUP BY url),
v AS (SELECT url, min(id) AS id FROM videos GROUP BY url)
SELECT l.url, v.id IS NOT NULL AS matched, v.id, l.times_listed, l.first_added
FROM l LEFT JOIN v ON v.url = l.url
