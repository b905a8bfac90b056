"""Schema inference and drift tracking for landed files."""
