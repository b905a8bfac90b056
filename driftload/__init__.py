"""Load nested JSON files with schema drift into flat tables, and monitor the load."""

__version__ = "0.1.0"
