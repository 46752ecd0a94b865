"""I/O for exports, the Parquet store, landing files, the web service and databases."""
