SELECT DISTINCT rd_from AS redirect_id, rd_title AS target_id FROM redirect
