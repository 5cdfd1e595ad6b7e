SELECT id, score, num_comments, CAST(coalesce(score, 0) + coalesce(num_comments, 0) AS DOUBLE) AS engagement_score
FROM forum_posts
