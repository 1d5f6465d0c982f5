"""Upserting newly downloaded exports into the table of current doses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.functions.delimited import BYTE_ORDER_MARK, split_fields
from dosetally.functions.text import empty_to_null
from dosetally.operators.filters import drop_empty
from dosetally.operators.key_filter import BloomFilterJoin, split_candidate_duplicates
from dosetally.operators.ranking import dedupe_by_key
from dosetally.plans.exports.damage import validate_lines
from dosetally.plans.exports.headers import export_layouts
from dosetally.plans.quality.duplicates import current_versions
from dosetally.sources.archive import archived_headers
from dosetally.sources.csv_files import text_schema
from dosetally.sources.sinks import publish_table
from dosetally.sources.stored_table import StoredTable
from dosetally.workspace import checkpoint, checkpoint_as_table

log = logging.getLogger(__name__)

# Anchored patterns that classify lines without splitting them: the standard header (case-insensitive,
# optionally quoted), and a record whose first field, the document id, is empty.
_STANDARD_HEADER = (
    f"(?i)^{BYTE_ORDER_MARK}?"
    + ";".join(f'(?:{name}|"{name}")' for name in EXPORT_COLUMNS)
    + r"\z"
)
_MISSING_DOCUMENT_ID_PATTERN = '^(?:"")?;'


def current_doses(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ``current_doses`` table in ``folder``, which holds one row per document id."""
    return StoredTable(
        spark, f"{folder}/current_doses", text_schema(EXPORT_COLUMNS), ["document_id"]
    )


def merge_exports_into_records(
    doses: DataFrame, lines: DataFrame, folder: str
) -> DataFrame:
    """Upsert export lines into :func:`current_doses`, and return that table with each row's ``action``.

    The first run initialises the table from ``doses``. Valid lines from files with the standard header are
    deduplicated by document id, keeping the last; other files and lines go to ``rejected_files`` and
    ``rejected_lines``. Only inserted and updated rows are written, in a single upsert, so the merge is
    idempotent. Only rows with a duplicate or incoming document id are shuffled, never the full table.
    """
    target = current_doses(doses.sparkSession, folder)
    if not target.versions.live():
        current = current_versions(drop_empty(doses, ["document_id"]))
        target.replace(
            current.select(
                *[empty_to_null(name).alias(name) for name in EXPORT_COLUMNS]
            )
        )

    record = F.struct(*EXPORT_COLUMNS)
    incoming = _incoming_records(lines, folder)
    matched = checkpoint_as_table(target.lookup(incoming.select("document_id")))
    stored_lookup = BloomFilterJoin(
        matched.select("document_id", record.alias("stored")), target.keys
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == record, "unchanged")
        .otherwise("updated")
    )
    classified = stored_lookup.extend(incoming).select(
        *EXPORT_COLUMNS, action.alias("action")
    )
    merged = checkpoint_as_table(classified)
    unmatched_target = BloomFilterJoin(
        matched.select("document_id"), target.keys
    ).unmatched(target.read())
    target.upsert(merged.filter(F.col("action") != "unchanged"))
    return unmatched_target.withColumn("action", F.lit("kept")).unionByName(merged)


def _incoming_records(lines: DataFrame, folder: str) -> DataFrame:
    """Return the last valid record for each document id, and write rejected files and lines to ``folder``."""
    layouts = checkpoint(export_layouts(archived_headers(lines)))
    rejected_files = layouts.filter(~F.col("is_standard")).select(
        "file_name", "header_text", "unknown", "missing"
    )
    if rejected_count := publish_table(
        rejected_files, f"{folder}/rejected_files"
    ).count():
        log.warning(
            "%d exports do not have the standard header; see %s/rejected_files",
            rejected_count,
            folder,
        )

    reason = F.coalesce(
        "reason", F.when(F.col("line_text").rlike(_STANDARD_HEADER), "repeated_header")
    )
    validated = validate_lines(lines, layouts.filter("is_standard")).withColumn(
        "reason", reason
    )
    publish_table(
        validated.filter(F.col("reason").isNotNull()), f"{folder}/rejected_lines"
    )

    export_cols = [
        empty_to_null(F.get("fields", i)).alias(name)
        for i, name in enumerate(EXPORT_COLUMNS)
    ]
    records = checkpoint_as_table(
        validated.filter(
            F.col("reason").isNull()
            & ~F.col("line_text").rlike(_MISSING_DOCUMENT_ID_PATTERN)
        )
        .withColumn("fields", split_fields("line_text"))
        .select("file_name", "line_no", *export_cols)
    )
    candidate_duplicates, unique_records = split_candidate_duplicates(
        records, ["document_id"]
    )
    deduplicated = dedupe_by_key(
        candidate_duplicates, ["document_id"], [F.desc("file_name"), F.desc("line_no")]
    )
    return deduplicated.union(unique_records).select(*EXPORT_COLUMNS)
