SELECT * FROM page WHERE page_namespace = 0
