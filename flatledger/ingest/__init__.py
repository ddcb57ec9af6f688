"""Ingest downloaded files into the insert-only main table: landing, staging and merging."""
