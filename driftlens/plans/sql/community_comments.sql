WITH k AS (
  SELECT subreddit FROM forum_comments WHERE subreddit IS NOT NULL AND subreddit <> '[deleted]'
  GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 1),
t AS (
  SELECT id, title FROM (
    SELECT id, title,
           row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM forum_posts)
  WHERE rn = 1),
c AS (
  SELECT * FROM forum_comments
  WHERE subreddit = (SELECT subreddit FROM k)
  ORDER BY CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END DESC NULLS LAST, id
  LIMIT 5000)
SELECT 'comment' AS type, c.id, CASE WHEN isnan(c.created_utc) THEN NULL ELSE c.created_utc END AS created_utc,
       c.subreddit, c.link_id, c.body, c.score, c.parent_id, 'https://www.reddit.com' || c.permalink AS permalink,
       t.title AS link_title
FROM c LEFT JOIN t ON starts_with(c.link_id, 't3_') AND t.id = substr(c.link_id, 4)
