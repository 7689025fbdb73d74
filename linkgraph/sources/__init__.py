"""Reading and writing tables: Parquet, JSON Lines, named views, staged results."""
