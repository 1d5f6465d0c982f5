"""Approximate results from samples and sketches, each with an error estimate."""
