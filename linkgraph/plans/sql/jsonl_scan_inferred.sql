SELECT rd_fragment, rd_from, CAST(rd_namespace AS BIGINT) AS rd_namespace, rd_title
FROM redirect
