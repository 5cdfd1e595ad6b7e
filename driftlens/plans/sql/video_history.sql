WITH s AS (
  SELECT url, scraped_at, any_value(view_count) AS views, any_value(like_count) AS likes,
         any_value(list_distinct(list_filter(list_transform(comments, lambda c: c.id), lambda i: i IS NOT NULL))) AS ids
  FROM video_scrapes GROUP BY url, scraped_at),
p AS (
  SELECT *, lag(scraped_at) OVER w AS from_at, lag(views) OVER w AS views_before, lag(likes) OVER w AS likes_before, lag(ids) OVER w AS ids_before
  FROM s WINDOW w AS (PARTITION BY url ORDER BY scraped_at))
SELECT url, from_at, scraped_at AS to_at, views - views_before AS views_gained, likes - likes_before AS likes_gained,
       CASE WHEN ids IS NOT NULL AND ids_before IS NOT NULL THEN len(list_filter(ids, lambda i: NOT list_contains(ids_before, i))) END AS comments_added,
       CASE WHEN ids IS NOT NULL AND ids_before IS NOT NULL THEN len(list_filter(ids_before, lambda i: NOT list_contains(ids, i))) END AS comments_removed
FROM p WHERE from_at IS NOT NULL
