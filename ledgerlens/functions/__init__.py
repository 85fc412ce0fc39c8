"""Column expressions shared by the reports: exact amounts, flags and keys."""
