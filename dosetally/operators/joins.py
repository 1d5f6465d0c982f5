"""Lookup joins that check the lookup table's size before broadcasting it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.operators.columns import literal_column
from dosetally.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.dosetally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_HASH_ENTRY_BYTES = 48
_MAX_EXPANSION = 256
_TASK_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """Checkpointed ``rows`` and their ``count``. ``lookup`` is the same data, with a broadcast hint if it fits."""

    rows: DataFrame
    count: int
    lookup: DataFrame


def checkpoint_measured(df: DataFrame) -> MeasuredCheckpoint:
    """Checkpoint ``df`` and measure its size in one pass, avoiding the extra job :func:`fits_broadcast` may run."""
    observed_df = df.observe("size", F.count(F.lit(1)), _total_bytes(df))
    checkpointed_df = checkpoint(observed_df)
    # Read metrics from the executed plan. An ``Observation`` waits for an event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    count = metrics.getLong(0)
    size_bytes = metrics.getLong(1)
    rows = checkpointed_df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    )
    return MeasuredCheckpoint(
        rows, count, F.broadcast(rows) if size_bytes <= broadcast_limit(df) else rows
    )


def as_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as the small side of a join. It is broadcast if it fits; otherwise AQE can handle skew."""
    return checkpoint_measured(df).lookup


def planned_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check whether broadcasting ``df`` the given number of ``times`` stays within the session's limit.

    A table whose files are hundreds of times smaller than the limit is assumed to fit. Otherwise measuring it
    triggers a job, so pass a materialized table or a checkpoint.
    """
    limit = broadcast_limit(df) // times
    return (
        planned_bytes(df) * _MAX_EXPANSION <= limit
        or df.agg(_total_bytes(df)).first()[0] <= limit
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it fits within the broadcast limit.

    Otherwise the join shuffles, and AQE splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``dim``, whose join keys must be unique. Unmatched rows get nulls."""
    return df.join(
        broadcast_if_small(dim), on if isinstance(on, str) else list(on), "left"
    )


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without shuffling a group to one task."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df.join(
        as_lookup(checkpointed_df.groupBy(key).agg(*aggregates)), key, "left"
    )


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit, in bytes, for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _total_bytes(df: DataFrame) -> Column:
    row = F.struct(*map(literal_column, df.columns))
    return F.coalesce(
        F.sum(F.octet_length(row.cast("string")) + _HASH_ENTRY_BYTES), F.lit(0)
    )
