"""Data quality checks and audits for the ledger, its lookup tables and downstream tables."""
