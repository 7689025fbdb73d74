WITH RECURSIVE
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
  WHERE cur NOT IN (SELECT rd_source FROM steps))
SELECT rd_source, rd_target FROM chains
