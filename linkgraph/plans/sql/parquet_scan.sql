SELECT * FROM page
