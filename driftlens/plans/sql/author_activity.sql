WITH r AS (
  SELECT author, subreddit, CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END AS t, 1 AS is_post,
         CAST(coalesce(score, 0) + coalesce(num_comments, 0) AS DOUBLE) AS pe, CAST(0 AS DOUBLE) AS cs
  FROM forum_posts
  UNION ALL
  SELECT author, subreddit, CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END, 0,
         CAST(0 AS DOUBLE), CAST(coalesce(score, 0) AS DOUBLE)
  FROM forum_comments)
SELECT author, CAST(sum(is_post) AS BIGINT) AS posts, CAST(sum(1 - is_post) AS BIGINT) AS comments,
       CAST(count(DISTINCT subreddit) AS BIGINT) AS communities,
       sum(pe) AS post_engagement, sum(cs) AS comment_score,
       min(t) AS first_activity, max(t) AS last_activity
FROM r
WHERE author IS NOT NULL AND author <> '[deleted]'
GROUP BY author
