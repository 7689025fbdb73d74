WITH
valid AS (
  SELECT * FROM link_changes
  WHERE action IN ('insert', 'delete') AND pl_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY change_id
      ORDER BY ingest_time, event_time, pl_from, pl_target_id, pl_from_namespace, action) = 1),
states AS (
  SELECT pl_from, pl_target_id, event_time AS since, arg_max(action = 'insert', change_id) AS present
  FROM valid GROUP BY ALL
  UNION ALL
  SELECT DISTINCT pl_from, pl_target_id, NULL, true FROM pagelinks WHERE pl_from IS NOT NULL),
turns AS (
  SELECT * FROM states
  QUALIFY present != lag(present, 1, false) OVER (PARTITION BY pl_from, pl_target_id ORDER BY since NULLS FIRST)),
periods AS (
  SELECT *, lead(since) OVER (PARTITION BY pl_from, pl_target_id ORDER BY since NULLS FIRST) AS until FROM turns)
SELECT pl_from, pl_target_id, since AS valid_from, until AS valid_to FROM periods WHERE present
