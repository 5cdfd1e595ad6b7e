WITH p AS (
  SELECT id, min(subreddit) AS subreddit,
         min(CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END) AS posted
  FROM forum_posts GROUP BY id),
c AS (
  SELECT coalesce(CASE WHEN starts_with(parent_id, 't3_') THEN substr(parent_id, 4) END,
                  CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) END) AS id,
         CASE WHEN isnan(created_utc) THEN NULL ELSE created_utc END AS t
  FROM forum_comments),
f AS (
  SELECT id, count(*) AS n, min(t) AS first_comment FROM c WHERE id IS NOT NULL GROUP BY id)
SELECT p.subreddit, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(f.n) AS BIGINT) AS answered,
       avg((f.first_comment - p.posted) / 3600.0) AS mean_hours_to_first_comment,
       max((f.first_comment - p.posted) / 3600.0) AS max_hours_to_first_comment
FROM p LEFT JOIN f ON p.id = f.id
WHERE p.subreddit IS NOT NULL
GROUP BY p.subreddit
