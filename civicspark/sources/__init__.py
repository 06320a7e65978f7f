"""Readers and writers for raw exports, raw zone snapshots, and Parquet and JSON tables."""
