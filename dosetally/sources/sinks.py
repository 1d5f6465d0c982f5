"""Output sinks: publish results as tables or delimited files, or collect them to the driver.

A published folder contains only the latest run's files, so any tool can read it. A rerun writes to a staging folder
and replaces the output only once complete. The previous output is moved to the hidden folder ``_superseded``.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dosetally.functions.delimited import SEPARATOR
from dosetally.operators.layout import rebalance
from dosetally.workspace import exists, list_names, move, qualified_path, write_text

_MARKER = "_PUBLISHED"


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, replacing any output published at ``path``, and return the written table."""
    spark = df.sparkSession
    with _staged_overwrite(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the table most recently published at ``path``."""
    if not exists(spark, f"{path}/{_MARKER}"):
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return spark.read.parquet(path)


def publish_delimited(df: DataFrame, path: str, num_files: int) -> str:
    """Write ``df`` as evenly sized delimited files, replacing any previous output, and return their folder.

    Exactly ``num_files`` files are written, named ``part-NNNNN*.csv``, each with a header. Values are quoted,
    embedded quotes are doubled, and whitespace is preserved.
    """
    spark = df.sparkSession
    with _staged_overwrite(spark, path) as staging_path:
        rebalance(df, num_files).write.option("maxRecordsPerFile", 0).csv(
            staging_path,
            sep=SEPARATOR,
            header=True,
            quoteAll=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        # Spark writes no file for an empty partition.
        written_parts = {
            name.split("-")[1]
            for name in list_names(spark, staging_path)
            if name.startswith("part-")
        }
        header = SEPARATOR.join(
            '"' + name.replace('"', '""') + '"' for name in df.columns
        )
        for part_no in {
            f"{part_no:05d}" for part_no in range(num_files)
        } - written_parts:
            write_text(spark, f"{staging_path}/part-{part_no}-empty.csv", f"{header}\n")
    return path


def collect_result(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Collect a small result to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``max_rows``."""
    result = df.limit(max_rows + 1).toPandas()
    if len(result) > max_rows:
        raise ValueError(
            f"The result has more than {max_rows} rows; store it as a table instead."
        )
    return result


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to write to, and move it to ``path`` on success."""
    if (existing_names := list_names(spark, path)) and _MARKER not in existing_names:
        raise FileExistsError(f"{path} holds files that this library did not publish.")
    parent, _, name = qualified_path(spark, path).rpartition("/")
    run_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/_incoming/{run_id}"
    yield staging_path
    write_text(spark, f"{staging_path}/{_MARKER}")
    if exists(spark, path):
        move(spark, path, f"{parent}/_superseded/{run_id}")
    move(spark, staging_path, path)
