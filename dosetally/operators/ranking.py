"""Ranking and top-N operators, each with explicit tie handling.

Every top-N operator is a ranking window function followed directly by a filter on it. Spark recognises this
pattern and applies the per-group limit in each task before the shuffle, so a very large group is never
shuffled in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName

TOP_N = 3


def rank_in_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add a per-group ``rank`` by descending ``value``. Ties share a rank and leave a gap: 1, 1, 3."""
    return df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value)))
    )


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], value: str, n: int = TOP_N
) -> DataFrame:
    """Return the rows of each group whose ``rank`` is at most ``n``. Ties can yield more than ``n`` rows."""
    return rank_in_group(df, keys, value).filter(F.col("rank") <= n)


def group_max_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return all rows with the maximum ``value`` in their group."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value)))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def top_n_exact(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_break: ColumnOrName,
    n: int = TOP_N,
) -> DataFrame:
    """Return at most ``n`` top rows per group, numbered by ``position``. Ties sort by ascending ``tie_break``."""
    return first_n(df, keys, [F.desc(value), tie_break], n)


def top_n_first_seen(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    seq: ColumnOrName,
    n: int = TOP_N,
    weight: str | None = None,
) -> DataFrame:
    """Return the ``n`` most frequent items per group, with ``count`` and ``position``.

    Ties are broken by first occurrence in ``seq`` order. For pre-aggregated input, ``weight`` names the
    column that holds each row's count.
    """
    occurrences = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*keys, item).agg(
        occurrences.alias("count"), F.min(seq).alias("_first_seen")
    )
    return top_n_exact(counts, keys, "count", "_first_seen", n).drop("_first_seen")


def first_n(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based row number in ``output_col``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(F.col(output_col) <= n)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return first_n(df, keys, order_by, 1, "_position").drop("_position")


def sort_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort by multiple keys. A column name with a leading minus, such as ``"-count"``, sorts descending."""
    return df.orderBy(*map(_sort_key, order_by))


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows as ordered by :func:`sort_rows`. Each task keeps only its local top ``k``."""
    return sort_rows(df, *order_by).limit(k)


def _sort_key(key: ColumnOrName) -> ColumnOrName:
    return F.desc(key[1:]) if isinstance(key, str) and key.startswith("-") else key
