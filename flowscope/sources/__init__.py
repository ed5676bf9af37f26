"""Readers and writers: Parquet tables, capture files, message logs, CSV."""
