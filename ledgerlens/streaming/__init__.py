"""Structured Streaming versions of the ledger reports."""
