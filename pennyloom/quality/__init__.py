"""Key constraint checks for the derived tables, and data quality audits for the ledger."""
