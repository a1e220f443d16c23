"""Readers for Parquet directories, files with legacy schemas, CSV files and database tables."""
