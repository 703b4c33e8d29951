"""Readers and writers for raw JSON documents and Parquet tables."""
