"""Readers and writers: Parquet tables, CSV exports and report sinks."""
