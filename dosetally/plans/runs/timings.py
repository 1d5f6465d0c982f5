"""Summary tables and chart data for run durations by stage and engine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.display import (
    ENGINE_COLORS,
    OTHER_COLOR,
    format_measure,
    lookup_or_default,
)
from dosetally.operators.stages import (
    fastest_engine_aggs,
    seconds_for_engine,
    pivot_stage_seconds,
    unpivot_stages,
    fastest_engine_per_stage,
)
from dosetally.plans.runs.entries import STAGES_WITH_TOTAL, logged_entries
from dosetally.sources.sinks import publish_table
from dosetally.workspace import checkpoint

# Maps each standard engine to its column in the summary.
ENGINE_COLUMNS = {"Spark": "spark_s", "Pandas": "pandas_s", "Python puro": "python_s"}


def run_timing_summary(timings: DataFrame) -> DataFrame:
    """Return the three standard engines' durations and the fastest of all engines, per run and stage.

    Duplicate log entries do not affect min or max, so no deduplication is needed and one shuffle is enough.
    """
    duration_aggs = [
        F.max(seconds_for_engine("engine", engine)).alias(column)
        for engine, column in ENGINE_COLUMNS.items()
    ]
    stage_timings = unpivot_stages(logged_entries(timings), STAGES_WITH_TOTAL)
    return stage_timings.groupBy("run_id", "stage").agg(
        *duration_aggs, *fastest_engine_aggs("engine", "engine_no")
    )


def timing_dashboard(timings: DataFrame, folder: str) -> DataFrame:
    """Write each engine's mean seconds per stage to ``timing_chart``, with a bar label and colour."""
    mean_durations = (
        unpivot_stages(logged_entries(timings).distinct(), STAGES_WITH_TOTAL)
        .groupBy("engine", "stage")
        .agg(F.count("*").alias("runs"), F.avg("seconds").alias("mean_s"))
    )
    chart_columns = {
        "label": format_measure("mean_s", 1, "s"),
        "color": lookup_or_default("engine", ENGINE_COLORS, OTHER_COLOR),
    }
    return publish_table(
        mean_durations.withColumns(chart_columns), f"{folder}/timing_chart"
    )


def stage_time_totals(timings: DataFrame) -> DataFrame:
    """Return each standard engine's total seconds and the fastest engine, per stage.

    Runs missing any of the three engines are excluded, so every total covers the same inputs.
    """
    entries = (
        logged_entries(timings).where(F.col("engine").isin(*ENGINE_COLUMNS)).distinct()
    )
    with_engine_count = entries.withColumn(
        "engines", F.count("*").over(Window.partitionBy("run_id"))
    )
    totals = checkpoint(
        with_engine_count.where(F.col("engines") == len(ENGINE_COLUMNS))
        .groupBy("engine")
        .agg(
            *[F.sum(stage).alias(stage) for stage in STAGES_WITH_TOTAL],
            F.min("engine_no").alias("engine_no"),
        )
    )
    pivoted_totals = pivot_stage_seconds(
        totals, "engine", STAGES_WITH_TOTAL, list(ENGINE_COLUMNS)
    ).withColumnsRenamed(ENGINE_COLUMNS)
    return pivoted_totals.join(
        fastest_engine_per_stage(totals, "engine", STAGES_WITH_TOTAL, "engine_no"),
        "stage",
    )
