WITH c AS (
  SELECT id, CASE WHEN starts_with(parent_id, 't3_') THEN substr(parent_id, 4)
                  WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) END AS post_id
  FROM forum_comments)
SELECT c.id, c.post_id, p.title AS post_title, p.permalink AS post_permalink, p.subreddit AS post_subreddit,
       CASE WHEN p.id IS NOT NULL THEN CAST(coalesce(p.score, 0) + coalesce(p.num_comments, 0) AS DOUBLE) END AS post_engagement_score
FROM c LEFT JOIN forum_posts p ON p.id = c.post_id
