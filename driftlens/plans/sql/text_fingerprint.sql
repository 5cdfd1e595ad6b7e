SELECT archive_url, collected_at, sha1(text) AS text_hash, CAST(length(text) AS BIGINT) AS chars
FROM snapshot_texts
