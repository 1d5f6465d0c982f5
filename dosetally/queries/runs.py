"""Performance analysis of the ranking run log."""

from pyspark.sql import DataFrame, SparkSession

from dosetally.plans.runs import performance, timings
from dosetally.queries import output_folder
from dosetally.sources.tables import load_table


def run_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's durations by stage and engine, with the fastest engine per stage."""
    return timings.run_timing_summary(load_table(spark, data_dir, "run_timings"))


def timing_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean seconds per engine and stage for the timing chart."""
    return timings.timing_dashboard(
        load_table(spark, data_dir, "run_timings"), output_folder(spark, output_dir)
    )


def engine_wins_by_input_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each engine is fastest in each input size class."""
    return performance.engine_wins_by_input_size(
        load_table(spark, data_dir, "run_timings")
    )


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slowest runs relative to the median of comparable runs."""
    return performance.slowest_runs(load_table(spark, data_dir, "run_timings"))


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed overhead and seconds per GiB for each engine and stage."""
    return performance.run_time_model(load_table(spark, data_dir, "run_timings"))


def stage_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum durations across runs by stage and engine, with the fastest engine per stage."""
    return timings.stage_time_totals(load_table(spark, data_dir, "run_timings"))
