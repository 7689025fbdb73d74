SELECT * FROM pagelinks
