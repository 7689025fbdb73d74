WITH
targets AS (
  SELECT lt_id, page_id FROM linktarget
  JOIN page ON lt_title = page_title AND lt_namespace = page_namespace
  WHERE page_namespace = 0),
links AS (
  SELECT pl_from AS source_id, page_id AS target_id
  FROM pagelinks JOIN targets ON pl_target_id = lt_id),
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
incount AS (SELECT dst AS page_id, count(*) AS n_sources FROM proper GROUP BY dst),
titles AS (
  SELECT page_id AS tid, page_title AS title FROM page WHERE page_namespace = 0)
SELECT CAST(row_number() OVER (ORDER BY n_sources DESC, page_id) AS INTEGER) AS rank,
       page_id, n_sources, title AS page_title
FROM incount LEFT JOIN titles ON tid = page_id
ORDER BY n_sources DESC, page_id LIMIT 100
