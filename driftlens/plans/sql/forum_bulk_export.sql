WITH r AS (
  SELECT 'post' AS type, id, created_utc, subreddit, author, id AS post_id, 1000 AS n FROM forum_posts
  UNION ALL
  SELECT 'comment', id, created_utc, subreddit, author,
         CASE WHEN starts_with(parent_id, 't3_') THEN substr(parent_id, 4) WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) END, 5000
  FROM forum_comments),
t AS (
  SELECT 'community' AS kind, subreddit AS name, * FROM r WHERE subreddit IS NOT NULL
  UNION ALL
  SELECT 'user', author, * FROM r WHERE author <> '[deleted]'),
k AS (
  SELECT *, row_number() OVER (PARTITION BY kind, name, type
                               ORDER BY CASE WHEN NOT isnan(created_utc) THEN created_utc END DESC NULLS LAST, id, post_id) AS pos
  FROM t QUALIFY pos <= n)
SELECT kind, name, type, pos, id, post_id,
       coalesce((kind, name, post_id) IN (SELECT (kind, name, id) FROM k WHERE type = 'post'), false) AS post_taken
FROM k
