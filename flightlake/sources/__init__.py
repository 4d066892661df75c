"""Readers and writers: Parquet tables, CSV, JSON records and arrays, the
catalog table over the raw zone, and partitioned report output."""
