WITH s AS (
  SELECT archive_url, collected_at, text,
         regexp_split_to_array(text, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]') AS parts
  FROM snapshot_texts)
SELECT archive_url, collected_at,
       CASE WHEN text IS NULL THEN NULL
            ELSE array_to_string(
                   list_filter(CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END,
                               lambda x: NOT starts_with(x, '[SOURCE]')),
                   chr(10)) END AS clean_text
FROM s
