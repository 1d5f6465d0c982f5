"""Streaming jobs that maintain rankings and counts incrementally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.delimited import SEPARATOR, has_text
from dosetally.functions.values import utc_date, week_start
from dosetally.operators.aggregates import group_count, group_sum, share_of_group
from dosetally.operators.joins import broadcast_if_small
from dosetally.operators.ranking import TOP_N, sort_rows, top_n_with_ties
from dosetally.plans.quality.duplicates import DOSE_KEY, with_dose_key
from dosetally.plans.ranking.from_exports import Binding
from dosetally.plans.ranking.rules import DEFAULT, PAIR, clean_doses
from dosetally.sources.csv_files import text_schema
from dosetally.sources.export_files import ExportFiles
from dosetally.sources.replay import ANY_FILE_AGE
from dosetally.sources.stored_table import StoredTable
from dosetally.streaming.job import StreamJob, batch_number
from dosetally.workspace import checkpoint


class TopVaccines(StreamJob):
    """Watches a folder for export files and publishes the ranking after each micro-batch, using the default rules.

    Column positions come from the first export in file name order, regardless of arrival order, so they are resolved
    for every batch. If a new file changes them, that batch reprocesses the earlier files. The folder may be empty
    when the job starts. ``columns`` and ``crlf`` have the same meaning as in the batch job.
    """

    columns = ("value", "_metadata")
    schema = "state string, vaccine string, count long, rank int"
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports_folder: str,
        n: int = TOP_N,
        columns: Mapping[str, str] | None = None,
        crlf: bool = False,
    ):
        super().__init__(spark, folder)
        self.exports_folder = exports_folder
        self.n = n
        self.named_columns = columns
        self.crlf = crlf
        self.counts = StoredTable(
            spark, f"{folder}/counts", "state string, vaccine string, count long"
        )
        self.counted = StoredTable(
            spark,
            f"{folder}/counted_files",
            "uri string, batch_no long, positions array<int>",
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the exports folder as a stream. Files must be added atomically and are read regardless of age."""
        reader = self.spark.readStream.option("maxFileAge", ANY_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.text(
            self.exports_folder,
            recursiveFileLookup=True,
            lineSep=self._exports().line_end,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )
        return lines.toDF("uri", "split_start", "line").filter(has_text("line"))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        exports = self._exports()
        binding = Binding.find(exports.header, self.named_columns)
        prev_counts = self.counts.read(before=batch_no)
        prev_files = self.counted.read(before=batch_no)
        latest_file = prev_files.orderBy(F.desc("batch_no")).first()
        if (
            latest_file is not None
            and tuple(latest_file.positions) != binding.positions
        ):
            lines = self.spark.read.text(
                self.exports_folder, recursiveFileLookup=True, lineSep=exports.line_end
            )
            prev_counts = DEFAULT.clean(
                _count_by_file(self.prepare(lines), binding).join(
                    prev_files, "uri", "left_semi"
                )
            )

        new_counts = checkpoint(_count_by_file(batch, binding))
        combined_counts = (
            DEFAULT.clean(new_counts)
            .select(*PAIR, "count")
            .union(prev_counts.select(*PAIR, "count"))
        )
        self.counts.replace(
            group_sum(combined_counts, PAIR, "count").filter(F.col("count") > 0),
            batch_no,
        )
        file_metadata = {
            "batch_no": F.lit(batch_no),
            "positions": F.lit(list(binding.positions)),
        }
        self.counted.append(
            new_counts.select("uri").distinct().withColumns(file_metadata), batch_no
        )
        self.table.replace(
            top_n_with_ties(self.counts.read(), ["state"], "count", self.n), batch_no
        )

    def result(self) -> DataFrame:
        return sort_rows(self.table.read(), "state", "rank", "vaccine")

    def _exports(self) -> ExportFiles:
        return ExportFiles(self.spark, self.exports_folder, self.crlf)


def _count_by_file(lines: DataFrame, binding: Binding) -> DataFrame:
    """Return ``(uri, state, vaccine, count)`` for the raw values. Header rows are counted, then subtracted."""
    schema_ddl = text_schema(binding.columns).toDDL()
    parsed = lines.select(
        "uri",
        F.when(F.col("split_start") == 0, F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.from_csv("line", schema_ddl, {"sep": SEPARATOR, "lineSep": "\n"}).alias(
            "record"
        ),
    )
    key_columns = [
        F.col("record")[column].alias(alias)
        for alias, column in zip(PAIR, binding.bound_columns)
    ]
    counts = parsed.groupBy("uri", *key_columns).agg(
        F.count("*").alias("count"), F.min("place").alias("place")
    )
    includes_header = (
        F.col("place") == F.min("place").over(Window.partitionBy("uri"))
    ).eqNullSafe(True)
    return counts.withColumn(
        "count", F.col("count") - includes_header.cast("int")
    ).drop("place")


class CorrectedCounts(StreamJob):
    """Counts distinct doses by state and vaccine, reassigning a dose when a correction arrives.

    The streaming state holds each dose's current version and the version counted in the batch where it first
    appeared. A second table stores only the few doses reassigned since then, with their current group. Each
    batch therefore accesses only the state of its own doses and that small table, never the full dose history.
    """

    columns = ("seq", "document_id", "received_at", "paciente_uf", "vacina_nome")
    schema = "state string, vaccine string, count long"
    large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "document_id string, moved_to struct<state: string, vaccine: string>"
        self.moved = StoredTable(spark, f"{folder}/moved", schema, ["document_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        state_vaccine = F.struct(
            F.col("paciente_uf").alias("state"), F.col("vacina_nome").alias("vaccine")
        )
        records = with_dose_key(stream).withColumn("batch_no", batch_number())
        return records.groupBy(*DOSE_KEY).agg(
            F.max_by(state_vaccine, F.struct("received_at", "seq")).alias("current"),
            F.max_by(
                state_vaccine, F.struct(-F.col("batch_no"), "received_at", "seq")
            ).alias("first_counted"),
            (F.min("batch_no") == F.max("batch_no")).alias("is_new"),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        doses = checkpoint(batch)
        corrections = checkpoint(self._moves(doses.filter("NOT is_new"), batch_no))
        self.moved.upsert(
            corrections.withColumnRenamed("current", "moved_to"), batch_no
        )

        added = (
            doses.filter("is_new")
            .select("current")
            .union(corrections.select("current"))
        )
        deltas = added.select("current.*", F.lit(1).alias("count")).union(
            corrections.select("counted.*", F.lit(-1))
        )
        counts = group_sum(
            self.table.read(before=batch_no).union(DEFAULT.clean(deltas)), PAIR, "count"
        )
        self.table.replace(counts.filter(F.col("count") > 0), batch_no)

    def _moves(self, existing_doses: DataFrame, batch_no: int) -> DataFrame:
        """Return the existing doses whose ``current`` state and vaccine differ from the ``counted`` values."""
        prev_corrections = self.moved.lookup(
            existing_doses.select("document_id"), before=batch_no
        )
        return (
            existing_doses.join(prev_corrections, "document_id", "left")
            .select(
                "document_id",
                "current",
                F.coalesce("moved_to", "first_counted").alias("counted"),
            )
            .filter(F.col("current") != F.col("counted"))
        )


class WeeklyRegionLeaders(StreamJob):
    """Computes each region's record count, share of the weekly total and top vaccine, by week received.

    The streaming state holds one count per week, region and vaccine, regardless of input volume.
    """

    columns = ("received_at", "paciente_uf", "vacina_nome")
    schema = "week_start date, region string, doses long, vaccine string, count long, region_pct double"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame):
        super().__init__(spark, folder)
        self.regions = regions

    def prepare(self, stream: DataFrame) -> DataFrame:
        enriched = clean_doses(stream, "received_at").join(
            broadcast_if_small(self.regions), "state"
        )
        return group_count(
            enriched,
            [
                week_start(utc_date("received_at")).alias("week_start"),
                "region",
                "vaccine",
            ],
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        top_vaccines = batch.groupBy("week_start", "region").agg(
            F.sum("count").alias("doses"),
            F.min_by("vaccine", F.struct(-F.col("count"), "vaccine")).alias("vaccine"),
            F.max("count").alias("count"),
        )
        self.table.replace(
            share_of_group(top_vaccines, ["week_start"], "doses", "region_pct"),
            batch_no,
        )
