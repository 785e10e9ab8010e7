"""Readers with declared schemas, and ingest jobs that validate and write tables."""
