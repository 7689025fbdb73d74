WITH RECURSIVE
valid_rows AS (
  SELECT * FROM link_changes
  WHERE action IN ('insert', 'delete') AND pl_from IS NOT NULL),
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id
      ORDER BY ingest_time, event_time, pl_from, pl_target_id, pl_from_namespace, action) AS rn FROM valid_rows)
  WHERE rn = 1),
winners AS (
  SELECT pl_from, pl_target_id, action, pl_from_namespace AS ns FROM (
    SELECT *, row_number() OVER (PARTITION BY pl_from, pl_target_id
                                 ORDER BY event_time DESC, change_id DESC) AS rn
    FROM valid )
  WHERE rn = 1),
base AS (
  SELECT pl_from, pl_target_id, min(pl_from_namespace) AS base_ns FROM pagelinks
  WHERE pl_from IS NOT NULL GROUP BY pl_from, pl_target_id),
merged AS (
  SELECT coalesce(b.pl_from, w.pl_from) AS pl_from,
         coalesce(b.pl_target_id, w.pl_target_id) AS pl_target_id,
         CASE WHEN w.action = 'insert' THEN w.ns ELSE b.base_ns END AS pl_from_namespace
  FROM base b FULL JOIN winners w
    ON b.pl_from = w.pl_from AND b.pl_target_id = w.pl_target_id
  WHERE w.action IS NULL OR w.action = 'insert'),
targets AS (
  SELECT lt_id, page_id FROM linktarget
  JOIN page ON lt_title = page_title AND lt_namespace = page_namespace
  WHERE page_namespace = 0),
links AS (
  SELECT pl_from AS source_id, page_id AS target_id
  FROM merged JOIN targets ON pl_target_id = lt_id),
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
reach(v, c) AS (
  SELECT DISTINCT source_vertex, source_vertex FROM und
  UNION SELECT u.target_vertex, r.c FROM reach r JOIN und u ON u.source_vertex = r.v),
components AS (
  SELECT v AS pageid, min(c) AS component_id FROM reach GROUP BY v)
SELECT pageid, component_id FROM components
