"""Readers for Parquet tables, databases, buckets and workbooks."""
