"""Readers for delivered files and their Parquet archive."""
