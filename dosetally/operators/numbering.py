"""Global row numbering without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName
from dosetally.operators.ranking import sort_rows
from dosetally.workspace import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers starting at 1. The result is checkpointed and stays sorted.

    The sort range-partitions the rows evenly, and each partition numbers its own rows. Only one summary row per
    partition is collected to compute the offsets. End ``order_by`` with a unique key: this makes the numbering
    deterministic and lets a skewed value span several partitions.
    """
    sorted_df = checkpoint(
        sort_rows(df, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_row_id": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = F.col("_row_id") + F.get(F.lit(offsets), "_range")
    return sorted_df.withColumn(name, row_number).drop("_range", "_row_id")
