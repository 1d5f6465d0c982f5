"""Data quality checks and cleaned tables for dose records."""
