WITH
valid_rows AS (
  SELECT * FROM link_changes
  WHERE action IN ('insert', 'delete') AND pl_from IS NOT NULL),
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id
      ORDER BY ingest_time, event_time, pl_from, pl_target_id, pl_from_namespace, action) AS rn FROM valid_rows)
  WHERE rn = 1),
timed AS (
  SELECT *, epoch_us(event_time) - (epoch_us(event_time) % 3600000000) AS ws_us FROM valid)
SELECT make_timestamp(ws_us) AS window_start, action, count(*) AS n_changes
FROM timed WHERE epoch_us(ingest_time) < ws_us + 3 * 3600000000
GROUP BY ws_us, action
