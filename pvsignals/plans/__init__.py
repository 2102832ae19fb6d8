"""Jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
