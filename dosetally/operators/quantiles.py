"""Exact quantiles that, unlike Spark's ``percentile``, never buffer all of a group's values in one task.

Low-cardinality values, such as days or ages, use a histogram. Continuous values use a distributed sort
and are selected by row number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.operators.numbering import number_rows


def with_cumulative_weights(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str = "count"
) -> DataFrame:
    """Prepare a histogram, with one row per group and value, for the aggregates below.

    Adds ``at_most``, the group's cumulative weight up to and including the value, and ``group_weight``, its total
    weight. Null values contribute no weight.
    """
    group_window = Window.partitionBy(*keys)
    weight_sum = F.sum(F.when(F.isnotnull(value_col), F.col(weight_col)))
    return df.withColumns(
        {
            "at_most": weight_sum.over(group_window.orderBy(value_col)),
            "group_weight": weight_sum.over(group_window),
        }
    )


def histogram_percentile(value_col: str, percentage: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percentage`` percent of the group at or below it."""
    return _min_where(
        value_col, F.col("at_most") * 100 >= F.col("group_weight") * percentage
    )


def histogram_median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values for even counts."""
    upper_median = _min_where(value_col, F.col("at_most") * 2 > F.col("group_weight"))
    return (histogram_percentile(value_col, 50).cast("double") + upper_median) / 2


def group_median(
    df: DataFrame, keys: Sequence[str], value_col: str, row_key: str, name: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the two middle values for even counts.

    ``row_key`` uniquely identifies rows within a group, so that even equal values can span partitions.
    """
    non_null_df = df.filter(F.isnotnull(value_col)).select(*keys, value_col, row_key)
    numbered_df = number_rows(non_null_df, [*keys, value_col, row_key])
    bounds_sum = F.min("position") + F.max("position")
    median_positions = (
        numbered_df.groupBy(*keys)
        .agg(
            F.array(F.shiftright(bounds_sum, 1), F.shiftright(bounds_sum + 1, 1)).alias(
                "middles"
            )
        )
        .select(F.explode("middles").alias("position"))
    )
    return (
        numbered_df.join(median_positions, "position", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(name))
    )


def _min_where(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))
