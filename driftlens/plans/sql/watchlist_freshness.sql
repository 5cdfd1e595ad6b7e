WITH w AS (SELECT url, min(added_at) AS listed_at FROM watchlist GROUP BY url),
s AS (
  SELECT DISTINCT ON (url) url, scraped_at,
         CASE WHEN regexp_full_match(upload_date, '[0-9]{8}') THEN try_strptime(upload_date, '%Y%m%d')::DATE END AS uploaded,
         list_max(list_transform(list_filter(comments, lambda c: c."timestamp" BETWEEN -62135596800 AND 253402300799),
                                 lambda c: c."timestamp")) AS commented
  FROM video_scrapes ORDER BY url, scraped_at DESC)
SELECT w.url, listed_at, scraped_at, date_diff('day', uploaded, listed_at::DATE)::INT AS days_since_upload,
       (floor(commented / 86400) - date_diff('day', DATE '1970-01-01', listed_at::DATE))::INT AS days_to_last_comment
FROM w LEFT JOIN s ON s.url = w.url
