"""Detect and deduplicate dose records that were resent, corrected or entered twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.functions.text import empty_to_null, is_filled
from dosetally.operators.aggregates import group_count
from dosetally.operators.filters import drop_empty
from dosetally.operators.joins import broadcast_if_small
from dosetally.operators.key_filter import split_candidate_duplicates
from dosetally.operators.ranking import TOP_N, dedupe_by_key, top_n_with_ties
from dosetally.plans.patients.visits import dated_doses
from dosetally.plans.ranking.rules import PAIR, dose_counts
from dosetally.sources.sinks import publish_table
from dosetally.workspace import checkpoint

DOSE_KEY = ["document_id", "own_seq"]


def with_dose_key(doses: DataFrame) -> DataFrame:
    """Add ``own_seq`` to complete :data:`DOSE_KEY`, the deduplication key shared by all deliveries of a dose.

    Each record without a document id is treated as a distinct dose, so missing ids do not create a skewed key.
    """
    return doses.withColumn(
        "own_seq", F.when(is_filled("document_id"), 0).otherwise(F.col("seq"))
    )


def record_fingerprint() -> Column:
    """Return a SHA-256 digest of the export columns for comparing records. Null and empty hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*EXPORT_COLUMNS)), 256))


def current_versions(doses: DataFrame) -> DataFrame:
    """Return the latest record per dose, by ``received_at`` then ``seq``. Records known to be unique skip the shuffle."""
    candidates, unique_records = split_candidate_duplicates(
        with_dose_key(doses), DOSE_KEY
    )
    return _last_deliveries(candidates).union(unique_records).drop("own_seq")


def latest_record_per_document(doses: DataFrame, folder: str) -> DataFrame:
    """Write each dose's latest record to ``current_records``, and return its main columns.

    ``deliveries`` counts the records received for the dose, and ``versions`` counts those with distinct content.
    """
    candidates, unique_records = split_candidate_duplicates(
        with_dose_key(doses), DOSE_KEY
    )
    version_counts = group_count(candidates, [*DOSE_KEY, record_fingerprint()])
    delivery_stats = version_counts.groupBy(*DOSE_KEY).agg(
        F.sum("count").alias("deliveries"), F.count("*").alias("versions")
    )
    duplicate_stats = delivery_stats.filter(F.col("deliveries") > 1)
    latest = _last_deliveries(candidates).join(duplicate_stats, DOSE_KEY, "left")
    current = latest.unionByName(unique_records, allowMissingColumns=True).fillna(
        1, ["deliveries", "versions"]
    )
    published = publish_table(
        current.select(*doses.columns, "deliveries", "versions"),
        f"{folder}/current_records",
    )
    return published.select(
        "seq",
        "document_id",
        "paciente_uf",
        "vacina_nome",
        "vacina_data",
        "received_at",
        "deliveries",
        "versions",
    )


def top_vaccines_deduplicated(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank vaccines per state using each dose's latest record. ``raw_count`` is the count before deduplication."""
    ranking = top_n_with_ties(
        dose_counts(current_versions(doses)), ["state"], "count", n
    )
    raw_counts = dose_counts(doses).withColumnRenamed("count", "raw_count")
    return ranking.join(raw_counts, PAIR).select(*PAIR, "count", "raw_count", "rank")


def same_day_double_doses(doses: DataFrame) -> DataFrame:
    """Return patient-days with multiple distinct documents, along with their facility counts and products.

    These are rare, so a cheap first pass finds them and the distinct aggregations run only on their records.
    """
    visit_keys = ["paciente_id", "day"]
    records = drop_empty(dated_doses(doses), ["document_id"])
    ids_differ = F.min("document_id") != F.max("document_id")
    flagged_visits = checkpoint(
        records.groupBy(*visit_keys)
        .agg(ids_differ.alias("differ"))
        .filter("differ")
        .select(*visit_keys)
    )
    return (
        records.join(broadcast_if_small(flagged_visits), visit_keys, "left_semi")
        .groupBy(*visit_keys)
        .agg(
            F.count_distinct("document_id").alias("documents"),
            F.count_distinct(empty_to_null("local_codigo")).alias("facilities"),
            F.sort_array(F.collect_set(empty_to_null("vacina_codigo"))).alias(
                "vaccine_codes"
            ),
        )
    )


def _last_deliveries(keyed_doses: DataFrame) -> DataFrame:
    return dedupe_by_key(keyed_doses, DOSE_KEY, [F.desc("received_at"), F.desc("seq")])
