WITH red AS (
  SELECT * FROM linktarget
  WHERE NOT EXISTS (SELECT 1 FROM page WHERE page_namespace = lt_namespace AND page_title = lt_title))
SELECT lt_id, lt_title, page_id, page_title
FROM red JOIN page ON page_namespace = lt_namespace
 AND (upper(substr(trim(replace(nfc_normalize(lt_title), ' ', '_'), '_'), 1, 1)) || substr(trim(replace(nfc_normalize(lt_title), ' ', '_'), '_'), 2)) = (upper(substr(trim(replace(nfc_normalize(page_title), ' ', '_'), '_'), 1, 1)) || substr(trim(replace(nfc_normalize(page_title), ' ', '_'), '_'), 2))
