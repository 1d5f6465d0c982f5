"""Type 2 slowly changing dimension (SCD2) history of dose records, used to reproduce past rankings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.operators.aggregates import group_count
from dosetally.operators.filters import drop_empty
from dosetally.operators.joins import as_lookup
from dosetally.operators.numbering import number_rows
from dosetally.sources.sinks import publish_table

_HISTORY_COLUMNS = [
    "seq",
    *EXPORT_COLUMNS,
    "version",
    "valid_from",
    "valid_to",
    "deliveries",
    "changed",
]


def dose_version_history(doses: DataFrame, folder: str) -> DataFrame:
    """Write :func:`dose_versions` to the ``dose_history`` table and return its main columns."""
    history = publish_table(dose_versions(doses), f"{folder}/dose_history")
    return history.select(
        "seq",
        "document_id",
        "version",
        "paciente_uf",
        "vacina_nome",
        *_HISTORY_COLUMNS[-4:],
    )


def dose_versions(doses: DataFrame) -> DataFrame:
    """Return one row per dose version: the first delivery, and each later one that changes an export column.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current version. ``deliveries``
    counts its source rows, and ``changed`` lists the columns that differ from the previous version.

    Most doses are delivered once and skip change detection. The rest are globally sorted and self-joined on adjacent
    row numbers to handle skew: even a document with a third of all rows is never processed by a single task.
    """
    deliveries = doses.select(
        "seq", *EXPORT_COLUMNS, F.col("received_at").alias("valid_from")
    )
    counts = group_count(drop_empty(doses, ["document_id"]), ["document_id"])
    duplicate_ids = as_lookup(counts.filter(F.col("count") > 1))
    version_defaults = {
        "version": F.lit(1),
        "valid_to": F.lit(None),
        "deliveries": F.lit(1),
        "changed": F.array(),
    }
    single_delivery = deliveries.join(
        duplicate_ids, "document_id", "left_anti"
    ).withColumns(version_defaults)
    multi_delivery = _versions(deliveries.join(duplicate_ids, "document_id"))
    return multi_delivery.select(_HISTORY_COLUMNS).union(
        single_delivery.select(_HISTORY_COLUMNS)
    )


def records_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the dose records, in the schema the rankings expect."""
    is_active = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return history.filter(is_active).select(
        "seq", *EXPORT_COLUMNS, F.col("valid_from").alias("received_at")
    )


def _versions(deliveries: DataFrame) -> DataFrame:
    """Build versions for doses with multiple deliveries. Each input row must include its dose's delivery ``count``."""
    values = F.array(*EXPORT_COLUMNS)
    prev = F.col("before")
    ordered = number_rows(deliveries, ["document_id", "valid_from", "seq"])
    lagged = ordered.select(
        "document_id", (F.col("position") + 1).alias("position"), values.alias("before")
    )
    changed_cols = [
        F.when(~F.col(name).eqNullSafe(prev[i]), name)
        for i, name in enumerate(EXPORT_COLUMNS)
    ]
    version_starts = (
        ordered.join(lagged, ["position", "document_id"], "left")
        .filter(~values.eqNullSafe(prev))
        .withColumn(
            "changed",
            F.when(prev.isNull(), F.array()).otherwise(
                F.array_compact(F.array(*changed_cols))
            ),
        )
    )
    versions = number_rows(version_starts.drop("before"), ["position"], "number")
    next_versions = versions.select(
        "document_id", F.col("number") - 1, "valid_from", "position"
    )
    offsets = versions.groupBy("document_id").agg(
        F.min("number").alias("first"), F.min("position").alias("start")
    )
    return (
        versions.join(as_lookup(offsets), "document_id")
        .join(
            next_versions.toDF("document_id", "number", "valid_to", "end"),
            ["number", "document_id"],
            "left",
        )
        .withColumn("version", (F.col("number") - F.col("first") + 1).cast("int"))
        .withColumn(
            "deliveries",
            F.coalesce("end", F.col("start") + F.col("count")) - F.col("position"),
        )
    )
