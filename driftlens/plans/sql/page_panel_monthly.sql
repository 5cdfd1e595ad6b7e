WITH s AS (
  SELECT *, CASE WHEN instr(archive_url, '/' || "timestamp" || '/') > 0
                 THEN substr(archive_url, instr(archive_url, '/' || "timestamp" || '/') + length("timestamp") + 2)
                 ELSE archive_url END AS page,
         regexp_split_to_array(text, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]') AS parts
  FROM snapshot_texts
  WHERE text IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{14}') AND try_strptime("timestamp", '%Y%m%d%H%M%S') IS NOT NULL),
v AS (
  SELECT page, "timestamp" AS ts, text, array_to_string(list_filter(
           CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END, lambda x: NOT starts_with(x, '[SOURCE]')), chr(10)) AS clean
  FROM s QUALIFY row_number() OVER (PARTITION BY page, "timestamp" ORDER BY collected_at DESC, text DESC) = 1),
m AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
p AS (
  SELECT page, month, max(ts) AS ts, max(ts) FILTER (WHERE ts < strftime(month, '%Y%m%d')) AS before
  FROM v JOIN m ON ts < strftime(month + INTERVAL 1 MONTH, '%Y%m%d') GROUP BY page, month)
SELECT p.page, strftime(month, '%Y-%m') AS month, p.ts AS "timestamp",
       date_diff('day', strptime(p.ts, '%Y%m%d%H%M%S')::DATE, last_day(month))::INT AS age_days, v.clean <> b.clean AS changed, v.text
FROM p JOIN v ON v.page = p.page AND v.ts = p.ts LEFT JOIN v b ON b.page = p.page AND b.ts = p.before
