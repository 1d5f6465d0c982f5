"""Partitioning and caching helpers. They do not affect query results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

DEFAULT_PARTITIONS = 24


def rebalance(df: DataFrame, num_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Repartition round-robin, so that partitions are evenly sized regardless of data skew."""
    return df.repartition(num_partitions)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly cache ``df``. The caller is responsible for unpersisting it."""
    df.persist().count()
    return df


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield materialize(df)
    finally:
        df.unpersist()
