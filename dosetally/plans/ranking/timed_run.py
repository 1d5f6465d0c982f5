"""Run a ranking in three timed stages: read, transform and aggregate.

The read stage also counts the raw pairs, so the checkpoints between stages have one row per distinct raw pair
rather than one per dose.
"""

import logging
import platform
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.operators.aggregates import grand_total, row_count
from dosetally.operators.joins import planned_bytes
from dosetally.operators.ranking import TOP_N
from dosetally.operators.stages import TOTAL
from dosetally.plans.ranking.rules import DEFAULT, RuleSet, count_raw_pairs
from dosetally.sources.sinks import publish_table
from dosetally.sources.stored_table import StoredTable
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

STAGES = ("read", "transform", "aggregate")


@dataclass(frozen=True)
class Stage:
    """The checkpointed output, start time and duration of one stage."""

    rows: DataFrame
    started_at: datetime
    seconds: float

    @classmethod
    def run(cls, build_df: Callable[[], DataFrame]) -> "Stage":
        """Build and checkpoint a stage's DataFrame, measuring the elapsed time."""
        started_at = datetime.now(UTC)
        timer_start = time.perf_counter()
        df = checkpoint(build_df())
        return cls(df, started_at, time.perf_counter() - timer_start)


@dataclass(frozen=True)
class RankingRun:
    """A completed ranking run and its three stages."""

    rules: RuleSet
    read: Stage
    transform: Stage
    aggregate: Stage

    @property
    def ranking(self) -> DataFrame:
        """The sorted result. It is checkpointed, so using it does not rescan the input."""
        return self.aggregate.rows

    @property
    def seconds(self) -> dict[str, float]:
        """The duration of each stage in seconds, followed by the total."""
        durations = {name: getattr(self, name).seconds for name in STAGES}
        return durations | {TOTAL: sum(durations.values())}


def finish_ranking(read_stage: Stage, rules: RuleSet, n: int = TOP_N) -> RankingRun:
    """Clean and rank the raw pair counts from a read stage, and log the durations of all three stages."""
    transform_stage = Stage.run(lambda: rules.clean(read_stage.rows))
    run = RankingRun(
        rules,
        read_stage,
        transform_stage,
        Stage.run(lambda: rules.rank(transform_stage.rows, n)),
    )
    log.info(
        "%s rules: %s",
        rules.name,
        ", ".join(f"{name} {s:.2f}s" for name, s in run.seconds.items()),
    )
    return run


def stage_timings(spark: SparkSession, runs: Sequence[RankingRun]) -> DataFrame:
    """Return one row per run, with its ``rule_set``, a one-based ``run_no`` and a column of seconds per stage."""
    entries = [
        F.struct(
            F.lit(run.rules.name).alias("rule_set"),
            F.lit(run_no).alias("run_no"),
            *[F.lit(seconds).alias(stage) for stage, seconds in run.seconds.items()],
        )
        for run_no, run in enumerate(runs, 1)
    ]
    return spark.tvf.inline(F.array(*entries))


def run_log(spark: SparkSession, folder: str) -> StoredTable:
    """Return the run log table in ``folder``.

    It uses the ``run_timings`` schema, so :mod:`dosetally.plans.runs` can analyse it.
    """
    schema = (
        "run_id long, engine string, engine_no int, started_at timestamp, machine string, cores int, ram_gb int, "
        "input_bytes long, read_s double, transform_s double, aggregate_s double"
    )
    return StoredTable(spark, f"{folder}/run_log", schema)


def log_runs(
    spark: SparkSession,
    folder: str,
    runs: Sequence[RankingRun],
    input_bytes: int | None,
) -> int:
    """Append runs over one input to the log, with each rule set as an engine, and return their shared ``run_id``."""
    table = run_log(spark, folder)
    run_id = table.versions.next_number() + 1
    run_metadata = {
        "run_id": run_id,
        "started_at": min(run.read.started_at for run in runs),
        "machine": platform.node(),
        "cores": spark.sparkContext.defaultParallelism,
        "ram_gb": None,
        "input_bytes": input_bytes,
    }
    rename_map = {"rule_set": "engine", "run_no": "engine_no"} | {
        stage: f"{stage}_s" for stage in STAGES
    }
    entries = stage_timings(spark, runs).withColumnsRenamed(rename_map)
    table.append(
        entries.withColumns(
            {name: F.lit(value) for name, value in run_metadata.items()}
        )
    )
    return run_id


def ranking_run_report(doses: DataFrame, folder: str, n: int = TOP_N) -> DataFrame:
    """Write the ranking of ``doses`` to ``folder``, log the run, and return row counts and seconds per stage."""
    run = finish_ranking(
        Stage.run(lambda: count_raw_pairs(doses, "paciente_uf", "vacina_nome")),
        DEFAULT,
        n,
    )
    ranking = publish_table(run.ranking, f"{folder}/ranking")
    log_runs(
        doses.sparkSession,
        folder,
        [run],
        planned_bytes(doses) if doses.inputFiles() else None,
    )

    row_counts = row_count(ranking).select(
        F.col("count").alias("ranked"),
        F.zeroifnull(grand_total(run.read.rows, "count")).alias("records"),
        F.zeroifnull(grand_total(run.transform.rows, "count")).alias("usable"),
    )
    stage_io_cols = [
        ("records", "records"),
        ("records", "usable"),
        ("usable", "ranked"),
        ("records", "ranked"),
    ]
    stage_metrics = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(rows_in).alias("rows_in"),
            F.col(rows_out).alias("rows_out"),
            F.lit(seconds).alias("seconds"),
        )
        for (stage, seconds), (rows_in, rows_out) in zip(
            run.seconds.items(), stage_io_cols
        )
    ]
    return row_counts.select(F.inline(F.array(*stage_metrics)))
