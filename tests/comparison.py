"""Helpers for comparing job output with a SQL query or a Python reference implementation."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir, statement: str) -> list[tuple]:
    return connect(data_dir).sql(statement).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC datetimes."""
    return [
        tuple(
            (
                value.astimezone(UTC).replace(tzinfo=None)
                if isinstance(value, datetime)
                else value
            )
            for value in row
        )
        for row in df.collect()
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of every query this thread ran in the block."""
    plans = []
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    status_store = spark._jsparkSession.sharedState().statusStore()
    initial_count = status_store.executionsCount()
    sc.setJobDescription(tag)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList(initial_count, 100_000).iterator()
    while executions.hasNext():
        if (execution := executions.next()).description() == tag:
            plans.append(execution.physicalPlanDescription())
    assert plans


def input_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of bytes its tasks read from files, according to Spark's metrics."""
    return stage_metric_total(spark, job, "inputBytes")


def stage_metric_total(
    spark: SparkSession, job: Callable[[], object], metric: str
) -> int:
    """Run ``job`` and return the sum of a Spark metric across all of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    stage_ids = {stage_id for info in jobs for stage_id in info.stageIds}
    status_store, stages = jvm_sc.statusStore(), []
    for stage_id in stage_ids:
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    # A long-running session evicts skipped stages immediately. Verify that no completed stage was evicted.
    completed = [stage for stage in stages if stage.status().name() == "COMPLETE"]
    assert len(completed) == sum(
        status_store.job(info.jobId).numCompletedStages() for info in jobs
    )
    return sum(getattr(stage, metric)() for stage in stages)


def assert_matches_sql(
    df: DataFrame, data_dir, statement: str, ordered: bool = False
) -> None:
    expected = connect(data_dir).sql(statement)
    assert df.columns == list(expected.columns)
    assert_same_rows(rows_of(df), expected.fetchall(), ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, comparing floats with a small tolerance and all other values exactly."""
    actual, expected = (
        [
            _plain(row)
            for row in (rows_of(rows) if isinstance(rows, DataFrame) else rows)
        ]
        for rows in (actual, expected)
    )
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(_equal, row, exp_row)
        ), f"got {row!r}, expected {exp_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _plain(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple):
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
