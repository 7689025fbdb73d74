WITH
targets AS (
  SELECT lt_id, page_id FROM linktarget
  JOIN page ON lt_title = page_title AND lt_namespace = page_namespace
  WHERE page_namespace = 0),
links AS (
  SELECT pl_from AS source_id, page_id AS target_id
  FROM pagelinks JOIN targets ON pl_target_id = lt_id),
proper AS (
  SELECT DISTINCT source_id AS src, target_id AS dst FROM links
  WHERE source_id IS NOT NULL AND source_id <> target_id)
SELECT e.src AS page_a, e.dst AS page_b FROM proper e
JOIN proper r ON e.src = r.dst AND e.dst = r.src
WHERE e.src < e.dst
