"""Batch loaders that ingest landed files into raw tables with audit columns."""
