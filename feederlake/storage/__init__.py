"""Parquet tables whose writes are safe to retry after a crash, and their catalog."""
