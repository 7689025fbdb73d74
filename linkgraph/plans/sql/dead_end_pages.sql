SELECT page_id, page_title FROM page
WHERE page_namespace = 0
  AND page_id NOT IN (SELECT rd_from FROM redirect)
  AND NOT EXISTS (SELECT 1 FROM pagelinks WHERE pl_from = page_id)
