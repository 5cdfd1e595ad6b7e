WITH l AS (
  SELECT subreddit,
         nullif(regexp_replace(lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)),
                               '^www\.', ''), '') AS host,
         author, CAST(coalesce(score, 0) + coalesce(num_comments, 0) AS DOUBLE) AS e
  FROM forum_posts
  WHERE subreddit IS NOT NULL AND NOT coalesce(ends_with(url, permalink), false))
SELECT subreddit, host, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS BIGINT) AS authors,
       sum(e) AS engagement
FROM l
WHERE host IS NOT NULL
GROUP BY subreddit, host
