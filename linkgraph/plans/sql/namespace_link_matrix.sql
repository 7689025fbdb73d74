SELECT pl_from_namespace AS from_ns, f.ns_name AS from_name,
       lt_namespace AS to_ns, t.ns_name AS to_name, count(*) AS n_links
FROM pagelinks JOIN linktarget ON pl_target_id = lt_id
LEFT JOIN ns_names f ON f.ns_id = pl_from_namespace
LEFT JOIN ns_names t ON t.ns_id = lt_namespace
GROUP BY pl_from_namespace, f.ns_name, lt_namespace, t.ns_name
