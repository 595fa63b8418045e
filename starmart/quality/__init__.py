"""Data quality checks and profiling for the raw tables, to run before a load."""
