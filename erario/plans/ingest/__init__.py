"""Data ingestion: fetch reports and read files from the landing zone."""
