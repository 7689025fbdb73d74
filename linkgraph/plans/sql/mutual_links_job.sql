WITH
targets AS (
  SELECT lt_id, page_id FROM linktarget
  JOIN page ON lt_title = page_title AND lt_namespace = page_namespace),
links AS (
  SELECT pl_from AS source_id, lt_id AS target_id FROM pagelinks JOIN targets ON pl_target_id = lt_id),
rmap AS (
  SELECT rd_from AS rd_source, page_id AS rd_target FROM redirect
  JOIN page ON rd_title = page_title AND rd_namespace = page_namespace
  WHERE rd_namespace = 0),
all_edges AS (
  SELECT coalesce(s.rd_target, source_id) AS source_final,
         coalesce(t.rd_target, target_id) AS target_final
  FROM links
  LEFT JOIN rmap s ON s.rd_source = source_id
  LEFT JOIN rmap t ON t.rd_source = target_id),
edges AS (SELECT DISTINCT * FROM all_edges),
sym AS (
  SELECT DISTINCT e.source_final AS page_a, e.target_final AS page_b FROM edges e
  JOIN edges r ON e.source_final = r.target_final AND e.target_final = r.source_final)
SELECT page_a, page_b FROM sym
