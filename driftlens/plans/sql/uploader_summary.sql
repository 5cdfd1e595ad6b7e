WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY view_count DESC NULLS LAST) AS rn
  FROM videos),
v AS (
  SELECT * FROM ranked WHERE rn = 1 AND uploader_id IS NOT NULL),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(upload_date, '[0-9]{8}') THEN upload_date END AS d FROM v)
SELECT uploader_id,
       arg_max(uploader, struct_pack(a := uploader IS NOT NULL, b := view_count IS NOT NULL,
                                     c := coalesce(view_count, 0), d := coalesce(uploader, ''))) AS uploader,
       CAST(count(*) AS BIGINT) AS videos,
       CAST(sum(view_count) AS BIGINT) AS views,
       CAST(sum(like_count) AS BIGINT) AS likes,
       CAST(sum(comment_count) AS BIGINT) AS comments,
       CASE WHEN sum(view_count) > 0 THEN CAST(sum(like_count) AS DOUBLE) / CAST(sum(view_count) AS DOUBLE) END AS like_rate,
       min(d) AS first_upload, max(d) AS last_upload
FROM dated
GROUP BY uploader_id
