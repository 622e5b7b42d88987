"""Readers and writers for Parquet exports, the CSV drop zone, databases and warehouse tables."""
