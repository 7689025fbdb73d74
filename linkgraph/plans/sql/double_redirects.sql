SELECT DISTINCT r.rd_from, p.page_id AS via_page
FROM redirect r JOIN page p ON p.page_namespace = r.rd_namespace AND p.page_title = r.rd_title
WHERE p.page_id IN (SELECT rd_from FROM redirect)
