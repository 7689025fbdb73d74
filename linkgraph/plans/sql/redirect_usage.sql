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
  WHERE rd_namespace = 0)
SELECT m.rd_source, m.rd_target,
       (SELECT count(*) FROM links WHERE target_id = m.rd_source) AS n_links
FROM (SELECT DISTINCT rd_source, rd_target FROM rmap) m
