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
  LEFT JOIN rmap t ON t.rd_source = target_id),
proper AS (
  SELECT DISTINCT source_final AS src, target_final AS dst FROM edges
  WHERE source_final IS NOT NULL AND target_final IS NOT NULL AND source_final <> target_final),
pairs AS (
  SELECT e.src AS page_a, e.dst AS page_b FROM proper e
  JOIN proper r ON e.src = r.dst AND e.dst = r.src
  WHERE e.src < e.dst),
und AS (
  SELECT page_a AS source_vertex, page_b AS target_vertex FROM pairs
  UNION SELECT page_b, page_a FROM pairs),
verts AS (SELECT page_a AS pageid FROM pairs UNION SELECT page_b FROM pairs),
cand AS (
  SELECT target_vertex, source_vertex AS component_id FROM und
  UNION ALL SELECT pageid, pageid FROM verts)
SELECT target_vertex, component_id FROM cand
