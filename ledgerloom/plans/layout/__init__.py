"""Dependency analysis and partitioning and clustering layouts for a project's SQL models."""
