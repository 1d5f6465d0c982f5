"""Parsing export headers and detecting schema drift.

Each job takes ``(file_name, header_text)``, from :meth:`ExportFiles.header_lines` for files or from
:func:`archived_headers` for a table of lines.
"""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS, ROLE_KEYWORDS
from dosetally.functions.delimited import split_fields
from dosetally.functions.text import strip_quotes
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)


def keyword_matches(names: Column, keywords: Sequence[str]) -> Column:
    """Return a boolean array marking which ``names`` contain every keyword when lower-cased."""
    return F.transform(
        names, lambda name: reduce(operator.and_, map(F.lower(name).contains, keywords))
    )


def first_match_position(matches: Column) -> Column:
    """Return the 1-based position of the first match from :func:`keyword_matches`, or 1 if there is none."""
    return F.greatest(F.array_position(matches, True), F.lit(1)).cast("int")


def export_headers(headers: DataFrame) -> DataFrame:
    """Explode each header into ``(file_name, position, column_name)`` rows, without normalising the names."""
    return headers.select(
        "file_name", F.posexplode(split_fields("header_text"))
    ).select(
        "file_name",
        (F.col("pos") + 1).alias("position"),
        F.col("col").alias("column_name"),
    )


def export_column_binding(headers: DataFrame) -> DataFrame:
    """Resolve each role to a column in each file by keyword, and report how many columns matched.

    If several columns match, the first in header order is used. No match causes a ``fallback`` to the first
    column, which is almost certainly wrong and is logged as a warning.
    """
    parsed = headers.select(
        "file_name",
        F.transform(split_fields("header_text"), strip_quotes).alias("names"),
    )
    role_matches = [
        F.struct(
            F.lit(role).alias("role"),
            keyword_matches(F.col("names"), keywords).alias("hits"),
        )
        for role, keywords in ROLE_KEYWORDS.items()
    ]
    position = first_match_position(F.col("hits"))
    match_count = F.size(F.array_remove("hits", False))
    bindings = checkpoint(
        parsed.select("*", F.inline(F.array(*role_matches))).select(
            "file_name",
            "role",
            position.alias("position"),
            F.element_at("names", position).alias("column_name"),
            match_count.alias("matches"),
            (match_count == 0).alias("fallback"),
        )
    )
    fallback_count, example = (
        bindings.filter("fallback")
        .agg(F.count("*"), F.min(F.struct("role", "file_name")))
        .first()
    )
    if fallback_count:
        log.warning(
            "%d searches fell back to the first column, such as for %s in %s",
            fallback_count,
            *example
        )
    return bindings


def export_header_check(headers: DataFrame) -> DataFrame:
    """Compare every header with that of the first export, ignoring case.

    In a union by position, files whose ``status`` is not ``same`` are misaligned from ``first_mismatch`` onwards.
    """
    parsed = headers.select("file_name", _lower_case_names().alias("names"))
    names = F.col("names")
    baseline = F.col("baseline")
    status = (
        F.when(names == baseline, "same")
        .when(F.sort_array(names) == F.sort_array(baseline), "reordered")
        .otherwise("different")
    )
    position_matches = F.zip_with(
        names, baseline, lambda actual, expected: actual.eqNullSafe(expected)
    )
    return parsed.withColumn(
        "baseline", parsed.agg(F.min_by("names", "file_name")).scalar()
    ).select(
        "file_name",
        F.size(names).alias("column_count"),
        status.alias("status"),
        F.sort_array(F.array_except(baseline, names)).alias("missing"),
        F.sort_array(F.array_except(names, baseline)).alias("extra"),
        F.nullif(F.array_position(position_matches, False), F.lit(0))
        .cast("int")
        .alias("first_mismatch"),
    )


def export_layouts(headers: DataFrame) -> DataFrame:
    """Compare every header with the standard export columns, ignoring case.

    Adds an ``is_standard`` flag, the ``unknown`` and ``missing`` column names, and the 1-based ``positions``
    of the standard columns in the header (0 for a missing column).
    """
    names = F.col("names")
    standard_names = F.lit(list(EXPORT_COLUMNS))
    layout_cols = {
        "is_standard": names == standard_names,
        "unknown": F.array_except(names, standard_names),
        "missing": F.array_except(standard_names, names),
        "positions": F.transform(
            standard_names, lambda name: F.array_position(names, name).cast("int")
        ),
    }
    return (
        headers.withColumn("names", _lower_case_names())
        .withColumns(layout_cols)
        .drop("names")
    )


def _lower_case_names() -> Column:
    return split_fields(F.lower("header_text"))
