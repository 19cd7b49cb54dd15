"""Parquet tables with atomic commits, and the batch jobs that write to them."""
