"""Readers and writers for source tables, incoming data deliveries, persisted tables and project files."""
