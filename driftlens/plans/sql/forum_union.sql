SELECT 'post' AS type, id, author, created_utc, subreddit, title, selftext, url, score, num_comments, permalink,
       CAST(NULL AS VARCHAR) AS link_id, CAST(NULL AS VARCHAR) AS body, CAST(NULL AS VARCHAR) AS parent_id
FROM forum_posts
UNION ALL
SELECT 'comment', id, author, created_utc, subreddit, NULL, NULL, NULL, score, NULL, permalink, link_id, body, parent_id
FROM forum_comments
