"""Read and restore exports archived as a table of ``(file_name, line_no, line_text)`` rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.delimited import has_text, strip_byte_order_mark
from dosetally.operators.joins import as_lookup
from dosetally.sources.export_files import ExportFiles
from dosetally.workspace import list_names, temporary_folder

PART_LINES = 250_000

_PLACEHOLDER_HEADER = "continued"


def first_lines(lines: DataFrame) -> DataFrame:
    """Return each export's first line, aggregating only line numbers and semi-joining to avoid shuffling the text."""
    first_line_numbers = as_lookup(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    return lines.join(first_line_numbers, first_line_numbers.columns, "left_semi")


def archived_headers(lines: DataFrame) -> DataFrame:
    """Return each export's first line as ``(file_name, header_line_no, header_text)``, without a byte-order mark."""
    headers = first_lines(lines).select(
        "file_name", "line_no", strip_byte_order_mark("line_text")
    )
    return headers.toDF("file_name", "header_line_no", "header_text")


def restore_exports(
    lines: DataFrame, folder: str, part_lines: int = PART_LINES
) -> None:
    """Append the archived exports to ``folder`` as files readable by :class:`ExportFiles`.

    Each export is split into parts of at most ``part_lines`` lines, so a large export is not bottlenecked on
    a single task.
    """
    partitioned_lines = lines.select(
        "file_name",
        F.floor(F.col("line_no") / part_lines).alias("part"),
        "line_no",
        "line_text",
    )
    (
        partitioned_lines.unionByName(_placeholder_headers(partitioned_lines))
        .select(
            F.concat("file_name", F.lit("@"), "part").alias("export"),
            "line_no",
            "line_text",
        )
        .repartition("export")
        .sortWithinPartitions("export", "line_no")
        .drop("line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("export")
        .text(folder)
    )


def restore_new_exports(lines: DataFrame, folder: str) -> None:
    """Restore only the archived exports that are not already in ``folder``."""
    spark = lines.sparkSession
    if list_names(spark, folder):
        existing_files = as_lookup(
            ExportFiles(spark, folder).listing.select("file_name")
        )
        lines = lines.join(existing_files, "file_name", "left_anti")
    restore_exports(lines, folder)


@contextmanager
def restored_exports(lines: DataFrame) -> Iterator[str]:
    """Restore the archived exports to a temporary folder scoped to the ``with`` block and yield its path."""
    with temporary_folder(lines.sparkSession, "exports") as folder:
        restore_exports(lines, folder)
        yield folder


def _placeholder_headers(partitioned_lines: DataFrame) -> DataFrame:
    """Build a placeholder header for readers to skip in every part except an export's first.

    Spark's CSV reader treats the first non-blank line as the header. If all preceding parts are blank, the real
    header has not appeared yet, so the placeholder is empty.
    """
    preceding_parts_window = (
        Window.partitionBy("file_name")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_lines.groupBy("file_name", "part")
        .agg(
            (F.min("line_no") - 1).alias("line_no"),
            F.bool_or(has_text("line_text")).alias("text"),
        )
        .withColumn("text_before", F.bool_or("text").over(preceding_parts_window))
        .filter(F.col("text_before").isNotNull())
        .select(
            "file_name",
            "part",
            "line_no",
            F.when(F.col("text_before"), _PLACEHOLDER_HEADER)
            .otherwise("")
            .alias("line_text"),
        )
    )
