"""Readers and writers: Parquet and CSV files, text lines, the session catalog and JDBC."""
