"""Stratified sampling with a fixed-size uniform sample per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.operators.aggregates import group_count
from dosetally.operators.joins import lookup_join
from dosetally.operators.ranking import first_n
from dosetally.workspace import checkpoint

# The probability that a group has fewer candidates than its sample needs is below exp(-_OVERSAMPLING_MARGIN).
_OVERSAMPLING_MARGIN = 60


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, row_key: str, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows from each group without replacement. Smaller groups are returned in full.

    Adds ``group_rows``, the group's total row count. Keys must not be null, and ``row_key`` must be unique.

    Each row gets a pseudorandom score between 0 and 1, and the lowest-scoring rows are selected. The score
    is a hash of ``row_key``, so a retried task samples the same rows. Scores above a threshold are filtered
    out before the shuffle (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013), so
    little more than ``size`` rows are shuffled per group, however large it is.
    """
    group_sizes = checkpoint(group_count(df, keys, "group_rows"))
    score = F.xxhash64(F.lit(seed), row_key) / 2.0**64 + 0.5
    threshold = (
        size
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * size)
    )
    candidates = lookup_join(df, group_sizes, keys).filter(
        score * F.col("group_rows") <= threshold
    )
    return first_n(candidates, keys, [score, row_key], size, "_draw").drop("_draw")
