WITH
rmap AS (
  SELECT rd_from AS rd_source, page_id AS rd_target FROM redirect
  JOIN page ON rd_title = page_title AND rd_namespace = page_namespace
  WHERE rd_namespace = 0)
SELECT rd_target AS page_id, count(DISTINCT rd_source) AS n_aliases,
       list_sort(list(DISTINCT rd_source)) AS alias_ids
FROM rmap GROUP BY rd_target
