SELECT pl_from, pl_target_id, count(*) AS n_rows FROM pagelinks
WHERE pl_from IS NOT NULL GROUP BY pl_from, pl_target_id HAVING count(*) > 1
