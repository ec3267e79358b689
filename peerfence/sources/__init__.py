"""Readers and writers for Parquet tables, N-Triples files, reports and incremental tables."""
