"""Shared storage for intermediate results, so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``. Paths are handled through the Hadoop
FileSystem API, so any URI scheme that Spark can write to is supported.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="dosetally-")
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def session_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder in shared storage and delete it when the context exits."""
    folder = session_folder(spark, prefix)
    try:
        yield folder
    finally:
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitions and their order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage.

    Downstream plans then use its actual size instead of an estimate. Iterative jobs need this because size
    estimates multiply with every join and would grow without bound across iterations.
    """
    spark = df.sparkSession
    table_path = f"{session_folder(spark, 'table')}/rows"
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, which resolves the same way on every node."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(dst_path) or not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small UTF-8 text file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
