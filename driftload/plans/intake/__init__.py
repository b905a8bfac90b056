"""Jobs that validate and read landed files before they are merged."""
