WITH a AS (
  SELECT author FROM forum_posts WHERE author IS NOT NULL AND author <> '[deleted]'
  GROUP BY author ORDER BY count(*) DESC, author LIMIT 1)
SELECT 'post' AS type, id, CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END AS created_utc,
       subreddit, title, selftext, url, score, num_comments, 'https://www.reddit.com' || permalink AS permalink
FROM forum_posts
WHERE author = (SELECT author FROM a)
ORDER BY CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END DESC NULLS LAST, id
LIMIT 1000
