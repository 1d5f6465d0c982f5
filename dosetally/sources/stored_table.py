"""A Parquet table maintained through incremental, idempotent writes."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from dosetally.operators.key_filter import BloomFilterJoin
from dosetally.operators.ranking import dedupe_by_key
from dosetally.sources.versions import CHANGES, FULL, Version, VersionedFolder
from dosetally.workspace import checkpoint

_DELETED = "_deleted"


class StoredTable:
    """A merge-on-read table with primary key columns ``keys``, which must never be null.

    An upsert writes only the changed rows, which are merged at read time. After ``compact_after``
    upserts the table is compacted into a full snapshot to keep reads cheap. A table without keys cannot be upserted.
    Files are range-partitioned by ``cluster_by``, so a filter on those columns skips most of them.

    Every write accepts a ``version``. A job that passes its batch number, and reads ``before`` that number,
    gets the same table no matter how often the batch is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        compact_after: int = 20,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.cluster_by = list(cluster_by)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``where`` is pushed down to the scans, ahead of the merge. A row that matches must still match after any update.
        """
        return self._read(before, lambda df: df if where is None else df.filter(where))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df``, a stored or cached DataFrame of key columns.

        The table is filtered during the scan. If ``keys_df`` is too large to broadcast, candidate matches are shuffled.
        """
        return self._read(before, BloomFilterJoin(keys_df, keys_df.columns).matching)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        with self.versions.commit(FULL, version) as folder:
            self._conform(df).write.parquet(folder)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` without reading the existing rows."""
        with self.versions.commit(CHANGES, version) as folder:
            self._conform(df).write.parquet(folder)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows that match ``delete_if`` are deleted."""
        if not self.keys:
            raise ValueError(
                "A table without keys can only be appended to or replaced."
            )
        changes = self._conform(
            df, (F.lit(False) if delete_if is None else delete_if).alias(_DELETED)
        )
        if len(self.versions.live(version)) > self.compact_after:
            self.replace(self._merge(self.read(version), checkpoint(changes)), version)
            return
        with self.versions.commit(CHANGES, version) as folder:
            changes.write.parquet(folder)

    def _read(
        self, before: int | None, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        versions = self.versions.live(before)
        deltas = [version for version in versions if version.kind == CHANGES]
        if not (self.keys and deltas):
            return apply_filter(self._scan(versions)).drop(_DELETED)
        delta_dfs = [
            self._scan([version]).withColumn("_version", F.lit(version.number))
            for version in deltas
        ]
        changes = apply_filter(reduce(DataFrame.union, delta_dfs))
        if len(deltas) > 1:
            changes = dedupe_by_key(changes, self.keys, [F.desc("_version")])
        return self._merge(
            (
                apply_filter(self._scan(versions[:1]))
                if versions[0].kind == FULL
                else None
            ),
            changes,
        )

    def _conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        conformed = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            *extra_columns
        )
        return conformed.orderBy(*self.cluster_by) if self.cluster_by else conformed

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_DELETED, BooleanType())])
        if not versions:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[version.folder for version in versions]
        )

    def _merge(self, base: DataFrame | None, changes: DataFrame) -> DataFrame:
        upserts = changes.filter(~F.col(_DELETED).eqNullSafe(True)).select(
            self.schema.names
        )
        if base is None:
            return upserts
        return (
            BloomFilterJoin(changes.select(self.keys), self.keys)
            .unmatched(base.select(upserts.columns))
            .union(upserts)
        )
