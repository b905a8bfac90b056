"""Merge deliveries into the stored table and audit the resulting changes."""
