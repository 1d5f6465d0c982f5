"""Two end-to-end jobs that read export files and write a report folder."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.display import OTHER_COLOR, REGION_COLORS, lookup_or_default
from dosetally.functions.text import trim_white_space
from dosetally.operators.numbering import number_rows
from dosetally.operators.ranking import TOP_N
from dosetally.operators.stages import (
    TOTAL,
    pivot_stage_seconds,
    fastest_engine_per_stage,
)
from dosetally.plans.ranking.from_exports import rank_exports
from dosetally.plans.ranking.leaders import group_leaders, region_shares
from dosetally.plans.ranking.rules import DEFAULT, RULE_SETS
from dosetally.plans.ranking.timed_run import (
    STAGES,
    RankingRun,
    log_runs,
    stage_timings,
)
from dosetally.sources.export_files import ExportFiles, Exports
from dosetally.sources.sinks import collect_result, publish_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def results_dashboard(
    spark: SparkSession,
    source: Exports,
    regions: DataFrame,
    folder: str,
    n: int = TOP_N,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank the exports under the default rules, write the report, and return the published panels."""
    exports = ExportFiles.of(spark, source)
    return _write_report(
        exports, rank_exports(spark, exports, [DEFAULT], n, columns), regions, folder
    )


def three_rule_comparison(
    spark: SparkSession,
    source: Exports,
    regions: DataFrame,
    folder: str,
    n: int = TOP_N,
    columns: Mapping[str, str] | None = None,
    default_only: bool = False,
) -> DataFrame:
    """Rank the exports under every rule set, write the report, and return a comparison of the rankings.

    The report's panels use the default rules.
    """
    exports = ExportFiles.of(spark, source)
    runs = rank_exports(
        spark, exports, [DEFAULT] if default_only else RULE_SETS, n, columns
    )
    _write_report(exports, runs, regions, folder)
    return publish_table(compare_rankings(runs), f"{folder}/comparison")


def dashboard_panels(ranking: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the rows of the ``ranking``, ``leaders`` and ``regions`` panels, numbered from 1 within each panel."""
    ranked = number_rows(
        ranking.join(regions, "state", "left"), ["state", "-count", "vaccine"]
    )
    panel_window = Window.partitionBy("panel").orderBy(
        F.desc("count"), "state", "region"
    )
    charts = (
        group_leaders(ranking, regions)
        .withColumn("panel", F.lit("leaders"))
        .unionByName(
            region_shares(ranking, regions).withColumn("panel", F.lit("regions")), True
        )
        .withColumn("position", F.row_number().over(panel_window))
    )
    return (
        ranked.withColumns(
            {"panel": F.lit("ranking"), "position": F.col("position").cast("int")}
        )
        .unionByName(charts, allowMissingColumns=True)
        .select("panel", "position", "state", "vaccine", "region", "count", "share_pct")
    )


def compare_rankings(runs: Sequence[RankingRun]) -> DataFrame:
    """Union all rankings and add columns measuring agreement between the rule sets.

    ``listed_by`` counts the rule sets that include the (state, vaccine) pair, ignoring whitespace around the
    vaccine name; ``same_count`` is true if every rule set includes it with this row's count.
    """
    rankings = [
        run.ranking.select(
            F.lit(run.rules.name).alias("rule_set"), "state", "vaccine", "count"
        )
        for run in runs
    ]
    partition_keys = ["state", trim_white_space("vaccine")]
    rule_sets = F.collect_set("rule_set")
    return reduce(DataFrame.union, rankings).withColumns(
        {
            "listed_by": F.size(rule_sets.over(Window.partitionBy(*partition_keys))),
            "same_count": F.size(
                rule_sets.over(Window.partitionBy(*partition_keys, "count"))
            )
            == len(runs),
        }
    )


def timing_summary(spark: SparkSession, runs: Sequence[RankingRun]) -> DataFrame:
    """Return one numbered row per stage, with each rule set's duration in seconds and the fastest rule set."""
    stages = [*STAGES, TOTAL]
    timings = stage_timings(spark, runs)
    seconds = pivot_stage_seconds(
        timings, "rule_set", stages, [run.rules.name for run in runs]
    )
    fastest = fastest_engine_per_stage(timings, "rule_set", stages, "run_no").drop(
        "winner_s"
    )
    return seconds.join(fastest, "stage").select(
        F.array_position(F.lit(stages), F.col("stage")).alias("stage_no"), "*"
    )


def write_charts(ranking: DataFrame, regions: DataFrame, folder: str) -> None:
    """Write a ranking's ``leader_bars`` and ``region_slices`` tables, including chart labels and colours."""
    publish_table(group_leaders(ranking, regions), f"{folder}/leader_bars")
    color = lookup_or_default("region", REGION_COLORS, OTHER_COLOR)
    publish_table(
        region_shares(ranking, regions).withColumn("color", color),
        f"{folder}/region_slices",
    )


def _write_report(
    exports: ExportFiles, runs: Sequence[RankingRun], regions: DataFrame, folder: str
) -> DataFrame:
    log_runs(exports.spark, folder, runs, exports.size_bytes)
    write_charts(runs[0].ranking, regions, folder)
    panels = publish_table(
        dashboard_panels(runs[0].ranking, regions), f"{folder}/panels"
    )
    timings = publish_table(
        timing_summary(regions.sparkSession, runs), f"{folder}/timings"
    )
    if log.isEnabledFor(logging.INFO):
        for run in runs:
            num_rows = run.ranking.count()
            seconds = run.seconds[TOTAL]
            log.info(
                "%s ranking: %d rows in %.2fs\n%s",
                run.rules.name,
                num_rows,
                seconds,
                _preview(run.ranking),
            )
        log.info(
            "Seconds per stage\n%s",
            _preview(timings.orderBy("stage_no").drop("stage_no")),
        )
    return panels


def _preview(df: DataFrame) -> str:
    return collect_result(df.limit(PREVIEW_ROWS), PREVIEW_ROWS).to_string(
        index=False, float_format="%.2f"
    )
