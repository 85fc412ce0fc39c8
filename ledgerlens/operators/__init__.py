"""Ledger operators: DataFrame-to-DataFrame functions built on Spark SQL."""
