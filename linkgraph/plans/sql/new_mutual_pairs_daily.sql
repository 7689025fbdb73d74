WITH
valid_rows AS (
  SELECT * FROM link_changes
  WHERE action IN ('insert', 'delete') AND pl_from IS NOT NULL),
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id
      ORDER BY ingest_time, event_time, pl_from, pl_target_id, pl_from_namespace, action) AS rn FROM valid_rows)
  WHERE rn = 1),
targets AS (
  SELECT lt_id, page_id FROM linktarget
  JOIN page ON lt_title = page_title AND lt_namespace = page_namespace
  WHERE page_namespace = 0),
rmap AS (
  SELECT rd_from AS rd_source, page_id AS rd_target FROM redirect
  JOIN page ON rd_title = page_title AND rd_namespace = page_namespace
  WHERE rd_namespace = 0),
midnights AS (
  SELECT b, epoch_us(TIMESTAMPTZ '2026-11-01 00:00:00+00') + b * 86400000000 AS t_us
  FROM range(0, 31) r(b)),
keys AS (
  SELECT pl_from, pl_target_id FROM pagelinks WHERE pl_from IS NOT NULL
  UNION SELECT pl_from, pl_target_id FROM valid),
last_change AS (
  SELECT m.b, v.pl_from, v.pl_target_id,
         arg_max(v.action, (epoch_us(v.event_time), v.change_id)) AS action
  FROM midnights m JOIN valid v ON epoch_us(v.event_time) < m.t_us
  GROUP BY m.b, v.pl_from, v.pl_target_id),
base AS (SELECT DISTINCT pl_from, pl_target_id FROM pagelinks WHERE pl_from IS NOT NULL),
state AS (
  SELECT m.b, k.pl_from, k.pl_target_id FROM midnights m CROSS JOIN keys k
  LEFT JOIN last_change c ON c.b = m.b AND c.pl_from = k.pl_from AND c.pl_target_id = k.pl_target_id
  LEFT JOIN base s ON s.pl_from = k.pl_from AND s.pl_target_id = k.pl_target_id
  WHERE c.action = 'insert' OR (c.action IS NULL AND s.pl_from IS NOT NULL)),
day_links AS (
  SELECT b, pl_from AS source_id, page_id AS target_id FROM state JOIN targets ON pl_target_id = lt_id),
day_edges AS (
  SELECT DISTINCT b, coalesce(s.rd_target, source_id) AS src, coalesce(t.rd_target, target_id) AS dst
  FROM day_links LEFT JOIN rmap s ON s.rd_source = source_id LEFT JOIN rmap t ON t.rd_source = target_id),
day_pairs AS (
  SELECT e.b, e.src AS page_a, e.dst AS page_b FROM day_edges e
  JOIN day_edges r ON e.b = r.b AND e.src = r.dst AND e.dst = r.src
  WHERE e.src < e.dst)
SELECT DATE '2026-11-01' + CAST(a.b - 1 AS INTEGER) AS day, a.page_a, a.page_b
FROM day_pairs a
WHERE a.b >= 1 AND NOT EXISTS (
  SELECT 1 FROM day_pairs p WHERE p.b = a.b - 1 AND p.page_a = a.page_a AND p.page_b = a.page_b)
