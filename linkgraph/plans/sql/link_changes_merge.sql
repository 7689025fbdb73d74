WITH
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
  WHERE w.action IS NULL OR w.action = 'insert')
SELECT pl_from, pl_target_id, pl_from_namespace FROM merged
