"""Validate and transform landed API responses and decoded feed records into ledger rows."""
