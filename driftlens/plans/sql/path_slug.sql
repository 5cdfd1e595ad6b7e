SELECT url, path, CASE WHEN s = '' THEN 'home' ELSE s END AS slug
FROM (SELECT url, path, trim(regexp_replace(path, '[^A-Za-z0-9-]+', '-', 'g'), '-') AS s FROM tracked_pages)
