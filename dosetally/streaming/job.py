"""Base class for streaming jobs, providing checkpointing, an output table and idempotent writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dosetally.sources.stored_table import StoredTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def batch_number() -> Column:
    """Return each row's micro-batch ID. Unlike the batch timestamp, it increases even if the clock goes back.

    Spark exposes the ID to tasks but not to expressions, so a UDF reads it. No data columns are sent to Python.
    """

    @F.arrow_udf("long")
    def current_batch(rows: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
        )

    return current_batch(F.lit(True))


class StreamJob(ABC):
    """A streaming query that maintains one table in ``folder``.

    Each micro-batch is committed under its batch ID. On restart, Spark resumes from the checkpoint and may
    retry its last batch, which then replaces the earlier attempt, so nothing is lost or counted twice.
    """

    #: The input columns required from the stream.
    columns: tuple[str, ...]
    #: The output table's schema, key columns and clustering columns.
    schema: str
    keys: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    output_mode = "update"
    #: Whether state grows with the record count. If so, RocksDB is used unless the session configures a state store.
    large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(
            spark, f"{folder}/table", self.schema, self.keys, cluster_by=self.cluster_by
        )

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the table."""
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``partitions`` overrides the session's shuffle partition count. Spark fixes that count when a job
        first starts, and every state partition adds overhead to every batch, even if it is empty.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with _query_settings(
            stream.sparkSession,
            settings,
            defaults=_ROCKSDB_STATE_SETTINGS if self.large_state else {},
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the table."""
        self.start(stream, partitions, availableNow=True).awaitTermination()
        return self.result()


@contextmanager
def _query_settings(
    spark: SparkSession, settings: dict[str, str], defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, and ``defaults`` where unset. A query started in the context keeps a copy."""
    with _SETTINGS_LOCK:
        original = {name: spark.conf.get(name, None) for name in defaults | settings}
        for name, value in (
            {name: original[name] or value for name, value in defaults.items()}
            | settings
        ).items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
