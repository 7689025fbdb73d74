WITH
targets AS (
  SELECT lt_id, page_id FROM linktarget
  JOIN page ON lt_title = page_title AND lt_namespace = page_namespace
  WHERE page_namespace = 0),
links AS (
  SELECT pl_from AS source_id, page_id AS target_id
  FROM pagelinks JOIN targets ON pl_target_id = lt_id),
rmap AS (
  SELECT rd_from AS rd_source, page_id AS rd_target FROM redirect
  JOIN page ON rd_title = page_title AND rd_namespace = page_namespace
  WHERE rd_namespace = 0),
edges AS (
  SELECT coalesce(s.rd_target, source_id) AS source_final,
         coalesce(t.rd_target, target_id) AS target_final
  FROM links
  LEFT JOIN rmap s ON s.rd_source = source_id
  LEFT JOIN rmap t ON t.rd_source = target_id)
SELECT source_final, target_final FROM edges
