"""Read export files: their names, headers and numbered lines.

An export is a single file, or consecutive parts in folders named ``export=NAME@N``. Every part but the first
starts with a placeholder line instead of a header. The multipart layout lets many tasks write one large export;
see :mod:`dosetally.sources.archive`.
"""

import io
import re
from functools import cached_property

import pyarrow
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.delimited import strip_byte_order_mark
from dosetally.operators.joins import as_lookup, planned_bytes
from dosetally.sources.csv_files import Paths, csv_header
from dosetally.workspace import checkpoint

_EXPORT_PART_PATTERN = r"^(.*/export=([^/]*))@(-?\d+)/[^/]*$"
_SPLIT_KEYS = ["uri", "split_start"]
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def export_name(uri: Column) -> Column:
    """Extract the export name from the ``_metadata.file_path`` of any scan.

    The name in a part's folder is escaped twice: by Spark's writer, and again in the URI.
    """
    folder_name = _unescape(F.regexp_extract(uri, _EXPORT_PART_PATTERN, 2))
    return _unescape(
        F.when(uri.rlike(_EXPORT_PART_PATTERN), folder_name).otherwise(
            F.substring_index(uri, "/", -1)
        )
    )


def export_id(uri: Column) -> Column:
    """Return an export's unique identifier: its file URI, or the name it was archived under."""
    return F.when(uri.rlike(_EXPORT_PART_PATTERN), export_name(uri)).otherwise(uri)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is read literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class ExportFiles:
    """Reader for the exports in a file, glob or folder. Input order is determined by export name.

    The line separator is LF, and CR is treated as data. With ``crlf``, the separator is CRLF.
    """

    def __init__(self, spark: SparkSession, path: Paths, crlf: bool = False):
        self.spark = spark
        self.path = path
        self.line_end = "\r\n" if crlf else "\n"

    @classmethod
    def of(cls, spark: SparkSession, source: "Exports") -> "ExportFiles":
        """Return ``source`` if it is already an instance, otherwise create one for that path."""
        return source if isinstance(source, cls) else cls(spark, source)

    @cached_property
    def listing(self) -> DataFrame:
        """Cached listing of ``(path, uri, file_name, part)`` for every non-empty file. No content is read."""
        return _with_export_metadata(
            self._files.select("path", F.col("_metadata.file_path").alias("uri"))
        )

    @property
    def size_bytes(self) -> int:
        """The total size of all files."""
        return planned_bytes(self._files)

    @cached_property
    def header(self) -> list[str]:
        """Column names from the first export's first non-blank line. They define field positions for all exports."""
        files = self.listing.orderBy("file_name", "part", "path")
        while (file := files.first()) is not None:
            if names := csv_header(
                self.spark, escape_glob(file.path), lineSep=self.line_end
            ).collect():
                return [name for _, name in names]
            files = files.filter(
                (F.col("file_name") == file.file_name) & (F.col("part") > file.part)
            )
        return [""]

    def header_lines(self) -> DataFrame:
        """Return ``(file_name, header_text)`` with the first line of each export.

        Spark's readers cannot stop after one line, so the files are opened with PyArrow, using its credentials.
        """

        # Nested so that it is pickled by value and executors do not need this package installed.
        def read_first_lines(batches):
            def read_first_line(uri):
                file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                with file_system.open_input_stream(path) as stream:
                    return io.BufferedReader(stream).readline().decode(errors="replace")

            for batch in batches:
                lines = pyarrow.array(
                    [read_first_line(uri) for uri in batch["uri"].to_pylist()],
                    pyarrow.string(),
                )
                yield pyarrow.record_batch(
                    {"file_name": batch["file_name"], "line": lines}
                )

        first_parts = (
            _with_unique_names(self.listing)
            .groupBy("file_name")
            .agg(F.min_by("uri", "part").alias("uri"))
        )
        lines = first_parts.repartition(
            self.spark.sparkContext.defaultParallelism
        ).mapInArrow(read_first_lines, "file_name string, line string")
        text = strip_byte_order_mark(
            F.regexp_replace("line", rf"{self.line_end}\z", "")
        )
        return lines.select("file_name", text.alias("header_text"))

    def lines_below_headers(self) -> DataFrame:
        """Return ``(file_name, line_text)`` for all but each export's first line, in one pass without a shuffle."""
        data_lines = self._scan.filter(
            (F.col("split_start") > 0) | (F.col("row_no") > 0)
        )
        file_names = as_lookup(self.listing.select("uri", "file_name"))
        return data_lines.join(file_names, "uri").select("file_name", "line_text")

    def lines(self) -> DataFrame:
        """Return ``(file_name, line_no, line_text, last_line_no)`` for every line, numbered from 1 per export."""
        return self.sift_lines(F.lit(False))[0]

    def sift_lines(self, condition: Column) -> tuple[DataFrame, DataFrame]:
        """Return all :meth:`lines` and a checkpointed subset: each export's first line and ``condition`` matches.

        A single pass counts the lines in every file split and checkpoints that small subset. The counts let each
        split number its own lines, so large files are read in parallel and their text is not shuffled. The files
        are scanned a second time only if the first DataFrame is used.
        """
        row_no = F.col("row_no")
        matched = F.when(
            condition | ((F.col("split_start") == 0) & (row_no == 0)),
            F.struct("row_no", "line_text"),
        )
        summary = checkpoint(
            self._scan.groupBy(*_SPLIT_KEYS, matched.alias("kept")).agg(
                F.max(row_no).alias("last_row_no")
            )
        )
        split_index = as_lookup(_index_splits(summary))

        def with_line_numbers(df: DataFrame) -> DataFrame:
            lines = df.join(split_index, _SPLIT_KEYS).filter(
                row_no >= F.col("first_row_no")
            )
            return lines.select(
                "file_name",
                (row_no + F.col("shift")).alias("line_no"),
                "line_text",
                "last_line_no",
            )

        return with_line_numbers(self._scan), with_line_numbers(
            summary.select(*_SPLIT_KEYS, "kept.*")
        )

    @cached_property
    def _scan(self) -> DataFrame:
        """``(uri, split_start, row_no, line_text)``, with rows numbered from 0 within their split.

        Spark splits files using the config of the session that opened them. A dedicated session sets the file
        open cost to a full split, which gives each split its own task and keeps split boundaries stable across
        passes regardless of the number of active executors.
        """
        scan_session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if name.startswith(("fs.", "spark.sql.files.")):
                scan_session.conf.set(name, value)
        bytes_per_core = self.size_bytes // self.spark.sparkContext.defaultParallelism
        scan_session.conf.set(
            "spark.sql.files.openCostInBytes", max(bytes_per_core, _MIN_SPLIT_BYTES)
        )
        scan_session.conf.set("spark.sql.files.minPartitionNum", 2**31 - 1)
        scan_session.conf.unset("spark.sql.files.maxPartitionNum")
        lines = scan_session.read.text(
            self.path, recursiveFileLookup=True, lineSep=self.line_end
        ).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("row_no"),
            F.col("value").alias("line_text"),
        )
        # A union inherits the session of its left side, so downstream work runs in the caller's session.
        return (
            self.spark.range(0)
            .limit(0)
            .select()
            .unionByName(lines, allowMissingColumns=True)
        )

    @cached_property
    def _files(self) -> DataFrame:
        return self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )


Exports = Paths | ExportFiles


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _with_export_metadata(files: DataFrame) -> DataFrame:
    part = F.regexp_extract("uri", _EXPORT_PART_PATTERN, 3).try_cast("bigint")
    return files.withColumns(
        {"file_name": export_name(F.col("uri")), "part": F.coalesce(part, F.lit(0))}
    )


def _with_unique_names(files: DataFrame) -> DataFrame:
    """Use the full location as ``file_name`` when exports in different folders share a name."""
    location = F.regexp_replace("uri", _EXPORT_PART_PATTERN, "$1")
    name_window = Window.partitionBy("file_name")
    is_unique = F.min(location).over(name_window) == F.max(location).over(name_window)
    return files.withColumn(
        "file_name", F.when(is_unique, F.col("file_name")).otherwise(location)
    )


def _index_splits(summary: DataFrame) -> DataFrame:
    """Return one row per split, with the offset (``shift``) that converts its row numbers to line numbers."""
    splits = summary.groupBy(*_SPLIT_KEYS).agg(
        F.max("last_row_no").alias("last_row_no")
    )
    export_window = Window.partitionBy("file_name")
    ordered_window = export_window.orderBy("part", "split_start")
    has_placeholder = (F.col("split_start") == 0) & (
        F.row_number().over(ordered_window) > 1
    )
    line_count = F.sum(F.col("last_row_no") - F.col("first_row_no") + 1)
    return (
        _with_unique_names(_with_export_metadata(splits))
        .withColumn("first_row_no", has_placeholder.cast("int"))
        .select(
            *_SPLIT_KEYS,
            "file_name",
            "first_row_no",
            (line_count.over(ordered_window) - F.col("last_row_no")).alias("shift"),
            line_count.over(export_window).alias("last_line_no"),
        )
    )
