WITH RECURSIVE
rmap AS (
  SELECT rd_from AS rd_source, page_id AS rd_target FROM redirect
  JOIN page ON rd_title = page_title AND rd_namespace = page_namespace
  WHERE rd_namespace = 0),
steps AS (SELECT DISTINCT rd_source, rd_target FROM rmap),
walk(origin, cur, hops, visited) AS (
  SELECT rd_source, rd_target, 1, [rd_target] FROM steps
  UNION ALL
  SELECT w.origin, s.rd_target, w.hops + 1, list_append(w.visited, s.rd_target)
  FROM walk w JOIN steps s ON s.rd_source = w.cur
  WHERE w.cur <> w.origin AND NOT list_contains(w.visited, s.rd_target))
SELECT origin AS rd_source, CAST(min(hops) AS INTEGER) AS cycle_length FROM walk
WHERE cur = origin GROUP BY origin
