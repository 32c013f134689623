"""Readers and writers: Parquet tables, CSV uploads, API responses, JDBC."""
