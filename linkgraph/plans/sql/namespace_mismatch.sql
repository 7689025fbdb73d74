SELECT pl_from, pl_from_namespace, page_namespace, count(*) AS n_rows
FROM pagelinks JOIN page ON pl_from = page_id
WHERE pl_from_namespace IS DISTINCT FROM page_namespace
GROUP BY pl_from, pl_from_namespace, page_namespace
