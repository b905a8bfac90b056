"""Ingest JSON files from landing directories into a table, a schema history and an archive."""
