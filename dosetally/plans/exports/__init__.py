"""Inspecting, loading and publishing export files."""
