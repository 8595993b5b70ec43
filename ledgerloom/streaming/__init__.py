"""Structured Streaming versions of the ledger jobs, reading from file sources."""
