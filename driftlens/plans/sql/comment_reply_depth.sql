WITH RECURSIVE c AS (
  SELECT id, min(parent_id) AS parent FROM forum_comments GROUP BY id),
walk AS (
  SELECT id, CAST(1 AS BIGINT) AS depth, substr(parent, 4) AS root_post_id
  FROM c WHERE starts_with(parent, 't3_')
  UNION ALL
  SELECT c.id, walk.depth + 1, walk.root_post_id
  FROM c JOIN walk ON starts_with(c.parent, 't1_') AND substr(c.parent, 4) = walk.id
  WHERE walk.depth < 100000)
SELECT c.id, w.depth, w.root_post_id FROM c LEFT JOIN walk w ON w.id = c.id
