"""Count, sum and percentage aggregations.

Spark partially aggregates these on the map side before the shuffle, so even a heavily skewed key
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName, as_column
from dosetally.functions.values import percent
from dosetally.operators.filters import drop_nulls


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``count``. Lazy, unlike ``DataFrame.count``."""
    return df.groupBy().count()


def group_count(
    df: DataFrame, keys: Sequence[ColumnOrName], name: str = "count"
) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def group_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, drop_null_keys: bool = True
) -> DataFrame:
    """Sum ``value_col`` grouped by ``keys``. Rows with a null key are dropped by default."""
    input_df = drop_nulls(df, keys) if drop_null_keys else df
    return input_df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def group_collect(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    value_col: str,
    tie_break: ColumnOrName,
) -> DataFrame:
    """Return one row per group with its ``total`` and ``items``: (item, value) pairs sorted by value descending.

    Pass pre-aggregated rows, so that each list's size is bounded by the group's number of distinct items.
    """
    entry = F.struct(
        -F.col(value_col),
        as_column(tie_break),
        F.struct(item_col, value_col).alias("pair"),
    )
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias("total"),
        F.sort_array(F.collect_list(entry))["pair"].alias("items"),
    )


def grand_total(df: DataFrame, value_col: str) -> Column:
    """Return the sum of ``value_col`` over all of ``df`` as a scalar subquery."""
    return df.agg(F.sum(value_col)).scalar()


def share_of_total(df: DataFrame, value_col: str, name: str = "share_pct") -> DataFrame:
    """Add each row's percentage of the ``value_col`` total, without shuffling the rows to a single partition."""
    return df.withColumn(name, percent(value_col, grand_total(df, value_col)))


def share_of_group(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str = "share_pct"
) -> DataFrame:
    """Add each pre-aggregated row's percentage of its group's ``value_col`` total."""
    return df.withColumn(
        name, percent(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))
    )
