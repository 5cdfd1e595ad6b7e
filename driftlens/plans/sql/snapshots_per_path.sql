SELECT path, CAST(count(*) AS BIGINT) AS count
FROM snapshot_texts
WHERE text IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{14}')
GROUP BY path
