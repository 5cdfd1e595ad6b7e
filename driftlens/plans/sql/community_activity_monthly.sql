WITH r AS (
  SELECT subreddit, created_utc, author, 'post' AS kind FROM forum_posts
  UNION ALL
  SELECT subreddit, created_utc, author, 'comment' FROM forum_comments)
SELECT subreddit, strftime(make_timestamp(CAST(created_utc * 1000000 AS BIGINT)), '%Y-%m') AS month,
       CAST(count(*) FILTER (WHERE kind = 'post') AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE kind = 'comment') AS BIGINT) AS comments,
       CAST(count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS BIGINT) AS authors
FROM r
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND NOT isnan(created_utc)
GROUP BY 1, 2
