"""Streaming jobs that incrementally update stored tables.

Dose records arrive months late and out of order, so no job uses a watermark: late records are never dropped,
and a job's output does not depend on arrival order or micro-batch boundaries.
"""
