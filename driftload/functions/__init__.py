"""Column expressions and type rules. Nothing here reads data or starts a job."""
