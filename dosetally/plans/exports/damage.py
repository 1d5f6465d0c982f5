"""Detecting truncated downloads and malformed lines. Each line is validated independently against its file's header.

The jobs take ``(file_name, line_no, line_text)``, from an archive table or :meth:`ExportFiles.lines`.
Headers are joined to the lines in their existing partitions, so no file is ever shuffled into a single task.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import ROLE_KEYWORDS
from dosetally.functions.delimited import (
    ends_inside_quotes,
    field_count,
    is_well_formed_record,
    is_blank_line,
    has_quoted_ends,
    split_fields,
)
from dosetally.functions.text import is_filled
from dosetally.operators.joins import as_lookup, lookup_join
from dosetally.plans.exports.headers import first_match_position, keyword_matches
from dosetally.sources.archive import archived_headers
from dosetally.sources.sinks import publish_table
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

_LINE_COLUMNS = ["file_name", "line_no", "line_text"]


def cut_export_report(lines: DataFrame) -> DataFrame:
    """Report each export's size, how many records have the fields needed for ranking, and if it is truncated."""
    names = F.col("names")
    headers = archived_headers(lines).withColumn("names", split_fields("header_text"))
    layouts = headers.select(
        "file_name",
        "header_line_no",
        F.size(names).alias("width"),
        first_match_position(keyword_matches(names, ROLE_KEYWORDS["state"])).alias(
            "state_at"
        ),
        first_match_position(keyword_matches(names, ROLE_KEYWORDS["vaccine"])).alias(
            "vaccine_at"
        ),
    )
    parsed = lines.select(*_LINE_COLUMNS, split_fields("line_text").alias("fields"))

    is_record = (F.col("line_no") > F.col("header_line_no")) & ~is_blank_line(
        "line_text"
    )
    has_state, has_vaccine = (
        is_filled(F.try_element_at("fields", F.col(pos)))
        for pos in ("state_at", "vaccine_at")
    )
    is_truncated = (F.size("fields") < F.col("width")) | (
        ~has_quoted_ends("line_text") & ends_inside_quotes("line_text")
    )
    last_record, last_truncated = (
        F.max(F.when(cond, F.col("line_no")))
        for cond in (is_record, is_record & is_truncated)
    )
    return (
        parsed.join(as_lookup(layouts), "file_name", "left")
        .groupBy("file_name")
        .agg(
            (F.sum(F.octet_length("line_text")) + F.count("*") - 1).alias("size_bytes"),
            F.count_if(is_record).alias("records"),
            F.count_if(
                is_record & (F.size("fields") < F.greatest("state_at", "vaccine_at"))
            ).alias("too_short"),
            F.count_if(is_record & has_state & has_vaccine).alias("usable"),
            (last_truncated == last_record).eqNullSafe(True).alias("ends_cut"),
        )
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines after each header, with their ``field_count`` and rejection ``reason`` (null if valid).

    ``headers`` is a materialised result of :func:`archived_headers`. Files missing from it are skipped.
    """
    layouts = headers.select(
        "file_name",
        "header_line_no",
        "header_text",
        field_count("header_text").alias("width"),
    )
    text = F.col("line_text")
    expected_count = F.col("width")
    reason = (
        F.when(is_blank_line(text), "blank")
        .when(text == F.col("header_text"), "repeated_header")
        .when(is_well_formed_record(text, expected_count), None)
        .when(ends_inside_quotes(text), "open_quote")
        .when(field_count(text) < expected_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    actual_count = F.when(is_blank_line(text), 0).otherwise(field_count(text))
    return (
        lookup_join(lines.select(*_LINE_COLUMNS), layouts, "file_name")
        .filter(F.col("line_no") > F.col("header_line_no"))
        .select(
            "file_name",
            "line_no",
            reason.alias("reason"),
            actual_count.alias("field_count"),
            "line_text",
        )
    )


def export_line_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write valid lines to ``accepted_lines`` and the rest to ``quarantined_lines``, and return the latter.

    Raises ``RuntimeError`` if the header, accepted and quarantined counts do not reconcile with the input count.
    """
    headers = checkpoint(archived_headers(lines))
    validated = validate_lines(lines, headers)
    is_valid = F.col("reason").isNull()
    accepted = publish_table(
        validated.filter(is_valid).select(*_LINE_COLUMNS), f"{folder}/accepted_lines"
    )
    quarantined = publish_table(
        validated.filter(~is_valid), f"{folder}/quarantined_lines"
    )

    total = lines.count()
    counts = (headers.count(), accepted.count(), quarantined.count())
    summary = "{} lines: {} headers, {} accepted, {} quarantined".format(total, *counts)
    if sum(counts) != total:
        raise RuntimeError(f"The lines do not add up. {summary}")
    log.info(summary)
    return quarantined
