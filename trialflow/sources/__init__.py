"""Readers and writers: Parquet tables, stored run files, CSV export."""
