"""Jobs that convert between nested records and flat tables."""
