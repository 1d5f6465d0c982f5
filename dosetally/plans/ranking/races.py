"""Benchmark the three rule sets on user-supplied exports and analyse the resulting run log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.operators.ranking import TOP_N
from dosetally.operators.stages import unpivot_stages
from dosetally.plans.ranking.dashboard import write_charts
from dosetally.plans.ranking.from_exports import rank_exports
from dosetally.plans.ranking.rules import RULE_SETS
from dosetally.plans.ranking.timed_run import log_runs, run_log
from dosetally.plans.runs.entries import STAGES_WITH_TOTAL, logged_entries
from dosetally.plans.runs.timings import run_timing_summary, timing_dashboard
from dosetally.sources.export_files import ExportFiles, Exports
from dosetally.sources.sinks import publish_table


def race_rankings(
    spark: SparkSession,
    source: Exports,
    regions: DataFrame,
    folder: str,
    n: int = TOP_N,
    columns: Mapping[str, str] | None = None,
    input_bytes: int | None = None,
) -> DataFrame:
    """Benchmark every rule set on the exports, append the run to the log in ``folder``, and return its metrics.

    Also writes ``timing_summary`` and ``timing_chart`` for the whole log, and the charts for this run's default
    ranking. The result has one row per rule set (``engine``) and stage, with the ranking's row and dose counts, the
    logged ``seconds``, and the stage's ``winner``. If set, ``input_bytes`` overrides the logged input size.
    """
    exports = ExportFiles.of(spark, source)
    runs = rank_exports(spark, exports, RULE_SETS, n, columns)
    run_id = log_runs(
        spark, folder, runs, exports.size_bytes if input_bytes is None else input_bytes
    )
    timings = run_log(spark, folder).read()
    summary = run_timing_summary(timings)
    publish_table(summary, f"{folder}/timing_summary")
    timing_dashboard(timings, folder)
    write_charts(runs[0].ranking, regions, folder)

    agg_exprs = F.count("*").alias("result_rows"), F.zeroifnull(F.sum("count")).alias(
        "result_doses"
    )
    run_totals = [
        run.ranking.select(F.lit(run.rules.name).alias("engine"), *agg_exprs)
        for run in runs
    ]
    totals = reduce(DataFrame.union, run_totals)
    return (
        unpivot_stages(
            logged_entries(timings.filter(F.col("run_id") == run_id)), STAGES_WITH_TOTAL
        )
        .join(totals, "engine")
        .join(summary, ["run_id", "stage"])
        .select(
            "run_id",
            "engine",
            "engine_no",
            "stage",
            "input_bytes",
            *totals.columns[1:],
            "seconds",
            "winner",
        )
    )
