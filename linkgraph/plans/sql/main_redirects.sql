SELECT * FROM redirect WHERE rd_namespace = 0
