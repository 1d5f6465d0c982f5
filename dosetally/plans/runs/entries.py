"""Run log entries: one row per run and engine, with per-stage and total durations in seconds."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.functions.values import is_finite
from dosetally.operators.stages import TOTAL, with_stage_total
from dosetally.plans.ranking.timed_run import STAGES

STAGES_WITH_TOTAL = (*STAGES, TOTAL)


def logged_entries(timings: DataFrame) -> DataFrame:
    """Return all log entries, including duplicates. An incomplete stage counts as 0 seconds."""
    stages = [F.col(f"{stage}_s").alias(stage) for stage in STAGES]
    return with_stage_total(
        timings.select(
            "run_id", "engine", "engine_no", "machine", "input_bytes", *stages
        ),
        STAGES,
    )


def measured_entries(timings: DataFrame) -> DataFrame:
    """Return deduplicated entries that have a known input size and all three stages completed.

    Adds ``size_class``, equal to ``floor(log2(input_bytes))``.
    """
    completion_checks = [
        is_finite(f"{stage}_s") & (F.col(f"{stage}_s") > 0) for stage in STAGES
    ]
    valid_timings = timings.filter(
        reduce(operator.and_, completion_checks, F.col("input_bytes") > 0)
    )
    return (
        logged_entries(valid_timings)
        .distinct()
        .withColumn("size_class", F.length(F.bin("input_bytes")) - 1)
    )
