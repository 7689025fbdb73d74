WITH
valid_rows AS (
  SELECT * FROM link_changes
  WHERE action IN ('insert', 'delete') AND pl_from IS NOT NULL),
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id
      ORDER BY ingest_time, event_time, pl_from, pl_target_id, pl_from_namespace, action) AS rn FROM valid_rows)
  WHERE rn = 1)
SELECT pl_from, (DATE '1970-01-01' + CAST((epoch_us(event_time) - (epoch_us(event_time) % 86400000000)) // 86400000000 AS INTEGER)) AS day,
       count(*) FILTER (WHERE action = 'insert') AS n_inserts,
       count(*) FILTER (WHERE action = 'delete') AS n_deletes
FROM valid GROUP BY pl_from, day
