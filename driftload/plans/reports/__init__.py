"""Reports and estimates about the staff data."""
