SELECT * FROM redirect
