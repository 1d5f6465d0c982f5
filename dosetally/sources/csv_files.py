"""Scans of UTF-8 delimited files with a header, using Spark's built-in CSV reader.

All columns are strings, and empty or missing fields are null. Spark parses only the columns that a query uses.
Every scan accepts ``columns`` to set the names instead of reading them from the header, plus any Spark reader option.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dosetally.functions.delimited import SEPARATOR, has_text, split_fields
from dosetally.operators.columns import literal_column
from dosetally.operators.filters import drop_empty

Paths = str | list[str]


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def csv_scan(
    spark: SparkSession,
    path: Paths,
    sep: str = SEPARATOR,
    columns: Sequence[str] | None = None,
    **options
) -> DataFrame:
    """Read one record per line, skipping blank lines. Quotes are escaped with a backslash, not by doubling."""
    schema = None if columns is None else text_schema(columns)
    return spark.read.options(**options).csv(path, schema=schema, sep=sep, header=True)


def csv_scan_multi(
    spark: SparkSession,
    glob_or_dir: Paths,
    sep: str = SEPARATOR,
    check_headers: bool = False,
    **options
) -> DataFrame:
    """Read multiple files as one table, skipping each header and matching columns by position.

    A file with a different column order is silently misread; set ``check_headers`` to raise an error instead.
    """
    return csv_scan(
        spark,
        glob_or_dir,
        sep,
        recursiveFileLookup=True,
        enforceSchema=not check_headers,
        **options
    )


def csv_header(
    spark: SparkSession, path: Paths, sep: str = SEPARATOR, **options
) -> DataFrame:
    """Return ``(position, name)`` for each column of the raw header at ``path``. Only one line is read."""
    lines = (
        spark.read.options(**options)
        .text(path, recursiveFileLookup=True)
        .filter(has_text("value"))
    )
    # ``take`` scans a file's splits in order, whereas ``limit`` within a plan uses whichever split arrives first.
    header_array = F.lit([row.value for row in lines.take(1)]).cast("array<string>")
    header_line = spark.tvf.explode(header_array).toDF("value")
    separator_swap = (sep + SEPARATOR, SEPARATOR + sep)
    header_fields = header_line.select(
        F.posexplode(split_fields(F.translate("value", *separator_swap)))
    )
    return header_fields.select(
        (F.col("pos") + 1).alias("position"),
        F.translate("col", *separator_swap).alias("name"),
    )


def csv_scan_truncated(
    spark: SparkSession, path: Paths, required_columns: Sequence[str], **options
) -> DataFrame:
    """Read files that may be truncated mid-row, keeping rows with values in all ``required_columns``.

    A row truncated after those columns is kept, which Spark's ``DROPMALFORMED`` mode does not guarantee.
    """
    return drop_empty(
        csv_scan_multi(spark, path, **options),
        [literal_column(name) for name in required_columns],
    )


def csv_scan_quoted(
    spark: SparkSession, path: Paths, multiline: bool = False, **options
) -> DataFrame:
    """Read files that escape quotes inside quoted fields by doubling them.

    With ``multiline``, quoted fields may contain line breaks, but each file is read by a single task.
    Use :mod:`dosetally.sources.quoted_records` to read large multiline files in parallel.
    """
    return csv_scan_multi(spark, path, escape='"', multiLine=multiline, **options)
