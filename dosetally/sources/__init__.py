"""Readers for export files and tables, and sinks for results."""
