"""Readers and writers: raw Parquet tables, JSON/CSV files, snapshots, JDBC, paged APIs."""
