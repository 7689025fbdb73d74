WITH RECURSIVE
rmap AS (
  SELECT rd_from AS rd_source, page_id AS rd_target FROM redirect
  JOIN page ON rd_title = page_title AND rd_namespace = page_namespace
  WHERE rd_namespace = 0),
steps AS (SELECT DISTINCT rd_source, rd_target FROM rmap),
walk(origin, cur, hops, visited, cyc) AS (
  SELECT rd_source, rd_target, 1, [rd_source, rd_target], rd_source = rd_target FROM steps
  UNION ALL
  SELECT w.origin, s.rd_target, w.hops + 1, list_append(w.visited, s.rd_target),
         list_contains(w.visited, s.rd_target)
  FROM walk w JOIN steps s ON s.rd_source = w.cur
  WHERE NOT w.cyc AND w.hops < 8),
ends AS (
  SELECT origin, hops, cur, cyc, cur IN (SELECT rd_source FROM steps) AS at_source FROM walk)
SELECT DISTINCT origin AS rd_source,
       CASE WHEN cyc THEN 'cycle' WHEN NOT at_source THEN 'page' ELSE 'too_long' END AS outcome,
       CAST(hops AS INTEGER) AS hops,
       CASE WHEN NOT cyc AND NOT at_source THEN cur END AS end_page
FROM ends
WHERE cyc OR NOT at_source OR hops = 8
