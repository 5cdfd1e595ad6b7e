WITH s AS (
  SELECT subreddit FROM forum_posts WHERE subreddit IS NOT NULL AND subreddit <> '[deleted]'
  GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 1)
SELECT 'post' AS type, id, CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END AS created_utc,
       subreddit, title, selftext, url, score, num_comments, 'https://www.reddit.com' || permalink AS permalink
FROM forum_posts
WHERE subreddit = (SELECT subreddit FROM s)
ORDER BY CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END DESC NULLS LAST, id
LIMIT 1000
