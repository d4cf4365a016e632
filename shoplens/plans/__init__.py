"""Whole jobs over a folder of tables: (spark, tables_dir) -> DataFrame."""
