"""Spark jobs that load, validate, rank and monitor the dose records of a vaccination campaign."""
