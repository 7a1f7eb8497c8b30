"""Reading and writing tables: Parquet tables by name and landed CSV files."""
