SELECT 'page' AS table_name, (SELECT count(*) FROM page) = 0 AS is_empty
UNION ALL SELECT 'pagelinks', (SELECT count(*) FROM pagelinks) = 0
UNION ALL SELECT 'redirect', (SELECT count(*) FROM redirect) = 0
UNION ALL SELECT 'linktarget', (SELECT count(*) FROM linktarget) = 0
