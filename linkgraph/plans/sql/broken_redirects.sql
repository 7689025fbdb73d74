SELECT DISTINCT rd_from, rd_namespace, rd_title FROM redirect r
WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = r.rd_namespace AND p.page_title = r.rd_title)
