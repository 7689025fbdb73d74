WITH status AS (
  SELECT lt_id,
         bool_or(p.page_id IS NOT NULL) AS resolves,
         bool_or(p.page_id IS NOT NULL AND lt_namespace = 0) AS main
  FROM linktarget LEFT JOIN page p ON p.page_namespace = lt_namespace AND p.page_title = lt_title
  GROUP BY lt_id),
reasons AS (
  SELECT pl_from, pl_from_namespace, pl_target_id,
         CASE WHEN pl_from IS NULL THEN 'null_source'
              WHEN pl_from NOT IN (SELECT page_id FROM page) THEN 'unknown_source'
              WHEN s.lt_id IS NULL THEN 'unknown_target'
              WHEN NOT s.resolves THEN 'red_target'
              WHEN NOT s.main THEN 'outside_main' END AS reason
  FROM pagelinks LEFT JOIN status s ON s.lt_id = pl_target_id)
SELECT * FROM reasons WHERE reason IS NOT NULL
