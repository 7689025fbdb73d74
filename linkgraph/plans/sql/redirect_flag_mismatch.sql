SELECT page_id, page_is_redirect, page_id IN (SELECT rd_from FROM redirect) AS has_redirect_row
FROM page
WHERE (coalesce(page_is_redirect = 'true', false)) <> (page_id IN (SELECT rd_from FROM redirect))
