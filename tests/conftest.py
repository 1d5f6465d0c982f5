import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession with a non-UTC time zone to catch code that assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "100000")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration values for the duration of one test."""
    with ExitStack() as stack:

        def override_conf(key: str, value) -> None:
            original = spark.conf.get(key, None)
            stack.callback(
                lambda: (
                    spark.conf.unset(key)
                    if original is None
                    else spark.conf.set(key, original)
                )
            )
            spark.conf.set(key, value)

        yield override_conf


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: about 11,000 dose records, with their exports and run log."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset ten times the sample size, large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
