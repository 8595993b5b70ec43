"""Synchronization of a YAML column catalog with warehouse table definitions."""
