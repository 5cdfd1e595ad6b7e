SELECT archive_url, "timestamp", CAST(substr("timestamp", 1, 4) AS INTEGER) AS year,
       substr("timestamp", 1, 4) || '-Q' || CAST((CAST(substr("timestamp", 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS quarter,
       substr("timestamp", 1, 6) AS month,
       substr("timestamp", 1, 4) || '-' || substr("timestamp", 5, 2) AS report_month
FROM captures
WHERE regexp_full_match("timestamp", '[0-9]{14}') AND try_strptime("timestamp", '%Y%m%d%H%M%S') IS NOT NULL
