"""Replay a stored table as a stream to backfill a streaming job's tables."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dosetally.workspace import list_names, temporary_folder

REPLAY_BATCHES = 3

# By default, a file stream ignores files more than a week older than the newest file it has seen.
ANY_FILE_AGE = "36500d"

_ROWS_PER_FILE = 250_000


class Replay(NamedTuple):
    """A replay stream and its number of input files."""

    stream: DataFrame
    files: int

    @property
    def partitions(self) -> int:
        """Enough shuffle partitions for every file and every core, capped at the session's configured number."""
        spark = self.stream.sparkSession
        target_partitions = max(self.files, spark.sparkContext.defaultParallelism)
        return min(
            target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )


@contextmanager
def replayed_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    num_batches: int = REPLAY_BATCHES,
    resumable: bool = False,
) -> Iterator[Replay]:
    """Yield a replay of ``columns`` for every row of a Parquet table, in about ``num_batches`` micro-batches.

    Each batch consists of whole files. A table with enough files is streamed in place; otherwise it is first
    split into a temporary copy that exists until the context exits. A ``resumable`` stream never uses a copy,
    because a job resuming from its checkpoint needs stable file paths.
    """
    df = spark.read.parquet(path).select(*columns)
    num_files = len(df.inputFiles())
    if resumable or num_files >= 2 * num_batches:
        parent, _, name = path.rpartition("/")
        is_file = list_names(spark, path) == [name]
        # A file stream accepts a single file only as a glob.
        yield _replay(
            df, f"{parent}/{{{name}}}" if is_file else path, num_files, num_batches
        )
        return
    rows_per_file = min(_ROWS_PER_FILE, math.ceil(df.count() / (2 * num_batches)))
    with temporary_folder(spark, "replay") as folder:
        tmp_path = f"{folder}/rows"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(tmp_path)
        yield _replay(
            df,
            tmp_path,
            sum(name.endswith(".parquet") for name in list_names(spark, tmp_path)),
            num_batches,
        )


def _replay(df: DataFrame, path: str, num_files: int, num_batches: int) -> Replay:
    options = {
        "maxFilesPerTrigger": math.ceil(num_files / num_batches),
        "maxFileAge": ANY_FILE_AGE,
    }
    stream = (
        df.sparkSession.readStream.schema(df.schema).options(**options).parquet(path)
    )
    return Replay(stream.select(df.columns), num_files)
