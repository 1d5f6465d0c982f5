"""Per-state vaccine rankings and their dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.campaign import ROLE_KEYWORDS
from dosetally.operators.columns import resolve_column
from dosetally.operators.ranking import TOP_N
from dosetally.plans.ranking import (
    dashboard,
    from_exports,
    leaders,
    races,
    rules,
    timed_run,
)
from dosetally.queries import output_folder
from dosetally.sources.archive import restored_exports
from dosetally.sources.tables import load_table, load_tables


def top_vaccines_by_state(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` vaccines per state from the export files, including ties."""
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return from_exports.top_vaccines_by_state(spark, path, n)


def top_vaccines_trimmed(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Rank vaccines after dropping missing-value markers and trimming labels, breaking ties by name."""
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return from_exports.top_vaccines_trimmed(spark, path, n)


def top_vaccines_first_seen(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Rank vaccines, preserving hyphenated names and breaking ties by input order."""
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return from_exports.top_vaccines_first_seen(spark, path, n)


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for each state's top vaccine, limited to the 20 highest dose counts."""
    return leaders.state_leaders(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def region_leader_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of doses, counting only each state's top vaccine."""
    return leaders.region_leader_shares(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def results_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one report with the ranking, top vaccines and region shares from the export files."""
    regions = load_table(spark, data_dir, "state_regions")
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return dashboard.results_dashboard(
            spark, path, regions, output_folder(spark, output_dir)
        )


def three_rule_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank vaccines from the export files under all three rule sets and show where the results differ."""
    regions = load_table(spark, data_dir, "state_regions")
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return dashboard.three_rule_comparison(
            spark, path, regions, output_folder(spark, output_dir)
        )


def ranking_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the row count and duration of each stage for one logged ranking run."""
    doses = load_table(spark, data_dir, "dose_records")
    return timed_run.ranking_run_report(doses, output_folder(spark, output_dir))


def benchmark_own_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark the three rule sets by home and by facility state, log both runs and report the fastest per stage."""
    lines, regions = load_tables(spark, data_dir, "export_lines", "state_regions")
    file_sizes = lines.groupBy("file_name").agg(
        (F.sum(F.octet_length("line_text") + 1) - 1).alias("bytes")
    )
    input_bytes = file_sizes.agg(F.sum("bytes")).first()[0] or 0
    folder = output_folder(spark, output_dir)
    bindings = [
        {"state": state_column, "vaccine": "vacina_nome"}
        for state_column in ("paciente_uf", "local_uf")
    ]
    with restored_exports(lines) as path:
        home_timings, facility_timings = [
            races.race_rankings(
                spark, path, regions, folder, TOP_N, binding, input_bytes
            )
            for binding in bindings
        ]
    return home_timings.union(facility_timings)


def leader_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each state's top vaccine is to the records dropped by the ranking."""
    return leaders.leader_margins(load_table(spark, data_dir, "dose_records"))


def partial_download_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's top vaccine in a simulated truncated download and compare it with the full result."""
    return leaders.partial_download_leaders(load_table(spark, data_dir, "dose_records"))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccines in ``dose_records`` using the default rules."""
    return rules.top_items(*_load_doses_and_columns(spark, data_dir))


def top_items_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccines in ``dose_records`` using the trimmed rules."""
    return rules.top_items_trimmed(*_load_doses_and_columns(spark, data_dir))


def top_items_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccines in ``dose_records`` using the first-seen rules, breaking ties by load order."""
    return rules.top_items_first_seen(
        *_load_doses_and_columns(spark, data_dir), seq="seq"
    )


def _load_doses_and_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column, Column]:
    doses = load_table(spark, data_dir, "dose_records")
    return (
        doses,
        resolve_column(doses, *ROLE_KEYWORDS["state"]),
        resolve_column(doses, *ROLE_KEYWORDS["vaccine"]),
    )
