"""End-to-end queries over a folder of Parquet tables, each a function of (spark, tables_dir)."""
