WITH RECURSIVE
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
steps AS (SELECT DISTINCT rd_source, rd_target FROM rmap),
walk(origin, cur, hops, visited) AS (
  SELECT rd_source, rd_target, 1, [rd_source, rd_target] FROM steps WHERE rd_source <> rd_target
  UNION ALL
  SELECT w.origin, s.rd_target, w.hops + 1, list_append(w.visited, s.rd_target)
  FROM walk w JOIN steps s ON s.rd_source = w.cur
  WHERE w.hops < 8 AND NOT list_contains(w.visited, s.rd_target)),
chains AS (
  SELECT DISTINCT origin AS rd_source, cur AS rd_target FROM walk
  WHERE cur NOT IN (SELECT rd_source FROM steps)),
edges AS (
  SELECT coalesce(s.rd_target, source_id) AS source_final,
         coalesce(t.rd_target, target_id) AS target_final
  FROM links
  LEFT JOIN chains s ON s.rd_source = source_id
  LEFT JOIN chains t ON t.rd_source = target_id),
proper AS (
  SELECT DISTINCT source_final AS src, target_final AS dst FROM edges
  WHERE source_final IS NOT NULL AND target_final IS NOT NULL AND source_final <> target_final),
pairs AS (
  SELECT e.src AS page_a, e.dst AS page_b FROM proper e
  JOIN proper r ON e.src = r.dst AND e.dst = r.src
  WHERE e.src < e.dst)
SELECT page_a, page_b FROM pairs
