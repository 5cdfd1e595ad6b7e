WITH l AS (SELECT DISTINCT url FROM watchlist),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY view_count DESC NULLS LAST) AS rn FROM videos)
  WHERE rn = 1)
SELECT l.url AS "URL", v.id AS "Id", v.title AS "Title", v.uploader AS "Uploader", v.view_count AS "View_count",
       CAST(coalesce(len(v.comments), 0) AS BIGINT) AS "Comment_rows"
FROM l JOIN v ON v.url = l.url
