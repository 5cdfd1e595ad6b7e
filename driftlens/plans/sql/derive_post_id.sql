SELECT 'post' AS type, id, id AS post_id FROM forum_posts
UNION ALL
SELECT 'comment' AS type, id,
       CASE WHEN starts_with(parent_id, 't3_') THEN substr(parent_id, 4)
            WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) END AS post_id
FROM forum_comments
