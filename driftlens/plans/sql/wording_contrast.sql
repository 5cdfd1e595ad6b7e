WITH s AS (
  SELECT *, CASE WHEN instr(archive_url, '/' || "timestamp" || '/') > 0
                 THEN substr(archive_url, instr(archive_url, '/' || "timestamp" || '/') + length("timestamp") + 2)
                 ELSE archive_url END AS page
  FROM snapshot_texts WHERE text IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{14}')),
l AS (
  SELECT unnest(regexp_split_to_array(text, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]')) AS line
  FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY page, "timestamp" ORDER BY collected_at DESC, text DESC) = 1)),
h AS (
  SELECT DISTINCT regexp_replace(
    trim(regexp_replace(line, '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')),
    '^\[[A-Z0-9_]+\] ?', '') AS passage
  FROM l WHERE NOT starts_with(line, '[SOURCE]')),
r AS (
  SELECT 'post' AS source, id, [title, selftext] AS parts FROM forum_posts
  UNION ALL SELECT 'comment', id, [body] FROM forum_comments
  UNION ALL SELECT 'video', c.id, [c.text] FROM (SELECT unnest(comments) AS c FROM videos)),
u AS (
  SELECT DISTINCT source, id, trim(regexp_replace(lower(array_to_string(
    list_transform(parts, lambda x: CASE WHEN x IS NULL OR x IN ('[deleted]', '[removed]') THEN '' ELSE x END), ' ')),
    '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS text
  FROM r),
w AS (
  SELECT true AS page, unnest(regexp_extract_all(lower(passage), '[\p{L}\p{N}_]+')) AS word FROM h WHERE length(passage) > 20
  UNION ALL SELECT false, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) FROM u),
c AS (SELECT word, count(*) FILTER (WHERE page) AS page_count, count(*) FILTER (WHERE NOT page) AS public_count FROM w GROUP BY word),
t AS (SELECT nullif(sum(page_count), 0) AS p, nullif(sum(public_count), 0) AS q FROM c)
SELECT word, page_count, public_count, ((page_count + 0.5::DOUBLE) / p) / ((public_count + 0.5::DOUBLE) / q) AS ratio
FROM c, t WHERE page_count + public_count >= 10
