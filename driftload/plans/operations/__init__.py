"""Operational reports on load runs, failures and lineage."""
