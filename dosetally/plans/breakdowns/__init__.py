"""Dose counts by state, location and time."""
