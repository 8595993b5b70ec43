"""Ledger models for enriched, classified and published transactions, and the jobs that maintain them."""
