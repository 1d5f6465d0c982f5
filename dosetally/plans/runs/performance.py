"""Run time analysis by engine and input size, including slow-run outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.values import first_match
from dosetally.operators.joins import lookup_join
from dosetally.operators.quantiles import group_median
from dosetally.operators.ranking import top_n_exact
from dosetally.operators.stages import unpivot_stages
from dosetally.plans.ranking.timed_run import STAGES
from dosetally.plans.runs.entries import STAGES_WITH_TOTAL, measured_entries
from dosetally.workspace import checkpoint

MEBIBYTE = 2**20
GIBIBYTE = 2**30
TOP_N_SLOW_RUNS = 20


def engine_wins_by_input_size(timings: DataFrame) -> DataFrame:
    """Compute wins, throughput and median slowdown per size class and engine, over multi-engine runs."""
    run_window = Window.partitionBy("run_id")
    comparison_columns = {
        "engines": F.count("*").over(run_window),
        "slowdown": F.col("total") / F.min("total").over(run_window),
        "won": F.row_number().over(run_window.orderBy("total", "engine_no", "engine"))
        == 1,
    }
    multi_engine_runs = checkpoint(
        measured_entries(timings)
        .withColumns(comparison_columns)
        .filter(F.col("engines") > 1)
    )
    group_keys = ["size_class", "engine"]
    totals = multi_engine_runs.groupBy(*group_keys).agg(
        F.count("*").alias("runs"),
        F.count_if("won").alias("wins"),
        (F.sum(F.col("input_bytes") / MEBIBYTE) / F.sum("total")).alias("mib_per_s"),
    )
    return totals.join(
        group_median(
            multi_engine_runs, group_keys, "slowdown", "run_id", "median_slowdown"
        ),
        group_keys,
    )


def slowest_runs(timings: DataFrame, n: int = TOP_N_SLOW_RUNS) -> DataFrame:
    """Return each engine's ``n`` slowest runs relative to the median for the same engine, machine and size class."""
    max_stage_seconds = F.greatest(*STAGES)
    entries = checkpoint(
        measured_entries(timings).select(
            "run_id",
            "engine",
            F.struct("engine", "machine", "size_class").alias("peers"),
            F.col("total").alias("total_s"),
            first_match(
                {stage: F.col(stage) == max_stage_seconds for stage in STAGES}
            ).alias("longest_stage"),
        )
    )
    peer_medians = checkpoint(
        group_median(entries, ["peers"], "total_s", "run_id", "typical_s")
    )
    ratios = lookup_join(entries, peer_medians, "peers").withColumn(
        "ratio", F.col("total_s") / F.col("typical_s")
    )
    return top_n_exact(ratios, ["engine"], "ratio", "run_id", n).select(
        "run_id", "engine", "total_s", "typical_s", "ratio", "longest_stage"
    )


def run_time_model(timings: DataFrame) -> DataFrame:
    """Fit a linear regression of seconds on input GiB per engine and stage, and predict the duration at 10 GiB."""
    input_gib = F.col("input_bytes") / GIBIBYTE
    sizes_differ = F.min("input_bytes") < F.max("input_bytes")
    intercept = F.regr_intercept("seconds", input_gib)
    slope = F.regr_slope("seconds", input_gib)
    return (
        unpivot_stages(measured_entries(timings), STAGES_WITH_TOTAL)
        .groupBy("engine", "stage")
        .agg(
            F.count("*").alias("runs"),
            F.when(sizes_differ, intercept).alias("fixed_s"),
            F.when(sizes_differ, slope).alias("s_per_gib"),
            F.when(sizes_differ, intercept + 10 * slope).alias("predicted_10_gib_s"),
            F.when(
                sizes_differ & (F.min("seconds") < F.max("seconds")),
                F.regr_r2("seconds", input_gib),
            ).alias("r2"),
        )
    )
