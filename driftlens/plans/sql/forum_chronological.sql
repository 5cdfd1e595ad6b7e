WITH r AS (
  SELECT 'post' AS type, id, CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END AS created_utc FROM forum_posts
  UNION ALL
  SELECT 'comment', id, CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END FROM forum_comments)
SELECT CAST(row_number() OVER (ORDER BY created_utc ASC NULLS LAST, id, type) AS BIGINT) AS seq, type, id, created_utc
FROM r
