"""Reshaping a job run log that has one duration column, in seconds, per stage."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.values import is_finite

TOTAL = "total"


def with_stage_total(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Add ``total``, the sum of the stage columns in order. Null and non-finite durations are replaced with 0."""
    cleaned = df.withColumns(
        {stage: F.when(is_finite(stage), F.col(stage)).otherwise(0) for stage in stages}
    )
    return cleaned.withColumn(TOTAL, reduce(operator.add, map(F.col, stages)))


def unpivot_stages(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Unpivot the stage columns into ``stage`` and ``seconds``, with one row per log entry and stage."""
    return df.unpivot(
        [name for name in df.columns if name not in stages],
        list(stages),
        "stage",
        "seconds",
    )


def pivot_stage_seconds(
    df: DataFrame, engine_col: str, stages: Sequence[str], engines: Sequence[str]
) -> DataFrame:
    """Return one row per stage, with a column of total seconds for each of ``engines``."""
    engine_aggs = [
        F.sum(seconds_for_engine(engine_col, engine)).alias(engine)
        for engine in engines
    ]
    return unpivot_stages(df, stages).groupBy("stage").agg(*engine_aggs)


def fastest_engine_per_stage(
    df: DataFrame, engine_col: str, stages: Sequence[str], tie_break: str
) -> DataFrame:
    """Return the fastest engine and its duration for each stage; see :func:`fastest_engine_aggs`."""
    return (
        unpivot_stages(df, stages)
        .groupBy("stage")
        .agg(*fastest_engine_aggs(engine_col, tie_break))
    )


def seconds_for_engine(engine_col: str, engine: str) -> Column:
    """Return ``seconds`` from :func:`unpivot_stages` where ``engine_col`` equals ``engine``, otherwise null."""
    return F.when(F.col(engine_col) == engine, F.col("seconds"))


def fastest_engine_aggs(engine_col: str, tie_break: str) -> list[Column]:
    """Return aggregate expressions for the fastest engine (``winner``) and its duration (``winner_s``).

    They apply to the output of :func:`unpivot_stages`. Ties are broken by ascending ``tie_break``, then by
    engine name.
    """
    fastest_engine = F.min_by(engine_col, F.struct("seconds", tie_break, engine_col))
    return [fastest_engine.alias("winner"), F.min("seconds").alias("winner_s")]
