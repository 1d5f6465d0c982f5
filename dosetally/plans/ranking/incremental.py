"""Incrementally update the ranking counts as export files arrive, reading each file once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.operators.aggregates import group_sum
from dosetally.operators.ranking import rank_in_group
from dosetally.plans.ranking.from_exports import Binding
from dosetally.plans.ranking.rules import DEFAULT, PAIR, count_raw_pairs
from dosetally.sources.csv_files import Paths
from dosetally.sources.export_files import ExportFiles, escape_glob, export_id
from dosetally.sources.stored_table import StoredTable
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)


class RankingStore:
    """Persisted counts per state and vaccine under the default rules, with a manifest of the loaded exports.

    Files are identified by path, so files with the same name in different folders are distinct exports. Each batch
    writes its counts and then its manifest entries under the same version number, and only the manifest write
    commits that version. A batch that fails between the two writes is therefore safe to retry. The first export
    loaded determines the column positions.
    """

    def __init__(self, spark: SparkSession, folder: str, crlf: bool = False):
        self.spark = spark
        self.crlf = crlf
        self.counts = StoredTable(
            spark,
            f"{folder}/counts",
            "state string, vaccine string, count long, files long",
        )
        self.loaded = StoredTable(
            spark, f"{folder}/loaded_files", "file_name string, read_as array<string>"
        )

    def refresh(self, path: Paths) -> int:
        """Ingest any new exports from a file, glob or folder, and return the number of files added."""
        source_files = ExportFiles(self.spark, path).listing.withColumn(
            "file_name", export_id(F.col("uri"))
        )
        new_files = checkpoint(
            source_files.join(self.loaded.read(), "file_name", "left_anti")
        )
        file_rows = new_files.select("file_name", "path").collect()
        if not file_rows:
            return 0
        batch = ExportFiles(
            self.spark, [escape_glob(file.path) for file in file_rows], self.crlf
        )
        manifest_row = self.loaded.read().first()
        header = manifest_row.read_as if manifest_row else batch.header

        version = self.loaded.versions.next_number()
        combined = self.counts.read(before=version).unionByName(
            _count_per_export(batch, Binding.find(header))
        )
        totals = combined.groupBy(*PAIR).agg(
            F.sum("count").alias("count"), F.sum("files").alias("files")
        )
        self.counts.replace(totals, version)
        self.loaded.append(
            new_files.select("file_name")
            .distinct()
            .withColumn("read_as", F.lit(header)),
            version,
        )

        num_added = len({file.file_name for file in file_rows})
        log.info("Loaded %d new exports", num_added)
        return num_added

    def ranking(self) -> DataFrame:
        """Return ``(state, vaccine, count, files, rank)`` over all loaded exports, with no top-N limit."""
        return rank_in_group(
            self.counts.read(before=self.loaded.versions.next_number()),
            ["state"],
            "count",
        )


def _count_per_export(exports: ExportFiles, binding: Binding) -> DataFrame:
    file_uri = F.col("_metadata.file_path").alias("uri")
    raw_counts = count_raw_pairs(
        binding.scan(exports), *binding.bound_columns, by=[file_uri]
    )
    cleaned = DEFAULT.clean(raw_counts).withColumn("file_name", export_id(F.col("uri")))
    counts = group_sum(cleaned, ["file_name", *PAIR], "count", drop_null_keys=False)
    return counts.select(*PAIR, "count", F.lit(1).alias("files"))
