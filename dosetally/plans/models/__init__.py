"""Models fitted to the dose records. Each logs its performance on held-out data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a record belongs to the 20% test split that is excluded from training."""
    return F.col("seq") % 5 == 0
