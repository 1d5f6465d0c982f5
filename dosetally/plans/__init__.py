"""Batch jobs, grouped by subject. Each takes DataFrames or paths and returns a DataFrame.

Jobs that can be expressed in SQL have an equivalent ``.sql`` file, named after the job, next to their code.
"""
