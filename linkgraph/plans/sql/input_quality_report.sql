SELECT 'page' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE page_id IS NULL) AS n_rows FROM page
UNION ALL SELECT 'page', 'duplicate_key', count(*) FROM page
  WHERE page_id IN (SELECT page_id FROM page GROUP BY page_id HAVING count(*) > 1)
UNION ALL SELECT 'page', 'duplicate_title', count(*) FROM page
  WHERE (page_namespace, page_title) IN (SELECT (page_namespace, page_title) FROM page
                                          GROUP BY page_namespace, page_title HAVING count(*) > 1)
UNION ALL SELECT 'linktarget', 'null_key', count(*) FILTER (WHERE lt_id IS NULL) FROM linktarget
UNION ALL SELECT 'linktarget', 'duplicate_key', count(*) FROM linktarget
  WHERE lt_id IN (SELECT lt_id FROM linktarget GROUP BY lt_id HAVING count(*) > 1)
UNION ALL SELECT 'linktarget', 'duplicate_title', count(*) FROM linktarget
  WHERE (lt_namespace, lt_title) IN (SELECT (lt_namespace, lt_title) FROM linktarget
                                      GROUP BY lt_namespace, lt_title HAVING count(*) > 1)
UNION ALL SELECT 'pagelinks', 'null_source', count(*) FILTER (WHERE pl_from IS NULL) FROM pagelinks
UNION ALL SELECT 'pagelinks', 'unknown_source', count(*) FROM pagelinks
  WHERE pl_from IS NOT NULL AND pl_from NOT IN (SELECT page_id FROM page WHERE page_id IS NOT NULL)
UNION ALL SELECT 'pagelinks', 'unknown_target', count(*) FROM pagelinks
  WHERE pl_target_id IS NOT NULL AND pl_target_id NOT IN (SELECT lt_id FROM linktarget WHERE lt_id IS NOT NULL)
UNION ALL SELECT 'pagelinks', 'repeated_row', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM pagelinks GROUP BY pl_from, pl_from_namespace, pl_target_id)
UNION ALL SELECT 'redirect', 'null_key', count(*) FILTER (WHERE rd_from IS NULL) FROM redirect
UNION ALL SELECT 'redirect', 'duplicate_key', count(*) FROM redirect
  WHERE rd_from IN (SELECT rd_from FROM redirect GROUP BY rd_from HAVING count(*) > 1)
UNION ALL SELECT 'redirect', 'unknown_source', count(*) FROM redirect
  WHERE rd_from IS NOT NULL AND rd_from NOT IN (SELECT page_id FROM page WHERE page_id IS NOT NULL)
UNION ALL SELECT 'redirect', 'not_flagged', count(*) FROM redirect
  WHERE rd_from IN (SELECT page_id FROM page WHERE page_is_redirect IS DISTINCT FROM 'true')
