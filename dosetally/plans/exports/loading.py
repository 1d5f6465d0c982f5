"""Loading export files into tables, and writing the dose table back to export files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.functions.delimited import is_blank_line, split_fields
from dosetally.functions.text import empty_to_null
from dosetally.operators.joins import lookup_join
from dosetally.operators.layout import DEFAULT_PARTITIONS
from dosetally.plans.exports.headers import export_layouts
from dosetally.sources.export_files import ExportFiles, Exports, escape_glob
from dosetally.sources.quoted_records import QuotedRecords
from dosetally.sources.sinks import publish_delimited, publish_table
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)


def load_exports_by_position(
    spark: SparkSession, source: Exports, folder: str
) -> DataFrame:
    """Load every data line into the ``exports`` table by column position, ignoring headers, and return the table.

    This is the cheapest load: one pass, no shuffle. Use it for files that share a column layout and have no
    multiline records.
    """
    lines = (
        ExportFiles.of(spark, source)
        .lines_below_headers()
        .filter(~is_blank_line("line_text"))
    )
    parsed = lines.select("file_name", split_fields("line_text").alias("fields"))
    return publish_table(
        parsed.select("file_name", *_columns_by_position(EXPORT_COLUMNS)),
        f"{folder}/exports",
    )


def load_exports_by_name(
    spark: SparkSession, source: Exports, folder: str
) -> DataFrame:
    """Load every record into the ``exports`` table, mapping columns by each file's header, and return the table.

    Multiline records are supported, and repeated header rows are dropped. Each file's unknown and missing
    columns are written to ``column_report``.
    """
    reader = QuotedRecords(ExportFiles.of(spark, source))
    layouts = checkpoint(export_layouts(reader.headers()))
    report = publish_table(
        layouts.select("file_name", "unknown", "missing"), f"{folder}/column_report"
    )
    if mismatch_count := report.filter(
        F.size("unknown") + F.size("missing") > 0
    ).count():
        log.warning(
            "%d exports have unknown or missing columns; see %s/column_report",
            mismatch_count,
            folder,
        )

    parsed = reader.records().select(
        "file_name", split_fields("record_text").alias("fields")
    )
    lookup = layouts.select(
        "file_name", "positions", split_fields("header_text").alias("header_names")
    )
    export_cols = [
        empty_to_null(F.get("fields", F.col("positions")[i] - 1)).alias(name)
        for i, name in enumerate(EXPORT_COLUMNS)
    ]
    records = lookup_join(parsed, lookup, "file_name").filter(
        ~F.col("fields").eqNullSafe(F.col("header_names"))
    )
    return publish_table(records.select("file_name", *export_cols), f"{folder}/exports")


def read_quoted_exports(spark: SparkSession, source: Exports) -> DataFrame:
    """Return ``(file_name, record_no, line_count, fields)`` for every data record, numbered in file order."""
    records = QuotedRecords(ExportFiles.of(spark, source)).numbered()
    return records.select(
        "file_name",
        "record_no",
        "line_count",
        split_fields("record_text").alias("fields"),
    )


def write_even_exports(
    doses: DataFrame, folder: str, files: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Write the dose records to evenly sized delimited files, then read them back and return the result.

    Each file is written by one task, so scale ``files`` with the table size. Reads split a file across many tasks.
    """
    columns = ["seq", *EXPORT_COLUMNS]
    output_path = publish_delimited(
        doses.select(*columns), f"{folder}/even_exports", files
    )
    records = QuotedRecords(
        ExportFiles(doses.sparkSession, escape_glob(output_path))
    ).records()
    parsed = records.select("file_name", split_fields("record_text").alias("fields"))
    seq, *export_cols = _columns_by_position(columns)
    file_no = F.split("file_name", "-")[1].cast("int")
    return parsed.select(
        seq.cast("bigint").alias("seq"), file_no.alias("file_no"), *export_cols
    )


def _columns_by_position(names: Sequence[str]) -> list[Column]:
    return [
        empty_to_null(F.get("fields", i)).alias(name) for i, name in enumerate(names)
    ]
