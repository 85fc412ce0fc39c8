"""Parquet sources and sinks with the ledger's fixed column contracts."""
