WITH t AS (
  SELECT id, title FROM (
    SELECT id, title,
           row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM forum_posts)
  WHERE rn = 1)
SELECT c.id, c.link_id, t.title AS link_title
FROM forum_comments c
LEFT JOIN t ON starts_with(c.link_id, 't3_') AND t.id = substr(c.link_id, 4)
