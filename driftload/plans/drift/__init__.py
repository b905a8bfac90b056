"""Jobs that detect and handle schema and value drift between incoming data and the stored table."""
