"""Cleaned dose tables, materialised once for reuse by downstream reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import PLACEHOLDER_DATE
from dosetally.functions.text import is_filled, upper_key
from dosetally.functions.values import parse_age, parse_date, utc_date
from dosetally.operators.aggregates import group_count
from dosetally.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from dosetally.operators.numbering import number_rows
from dosetally.plans.ranking.rules import clean_doses
from dosetally.sources.sinks import publish_table
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

_TYPED_COLUMNS = ["state", "age", "birth_date", "dose_date"]


def clean_doses_table(doses: DataFrame, regions: DataFrame, folder: str) -> DataFrame:
    """Write ``(seq, state, vaccine, region)`` for every usable dose to ``clean_doses``, partitioned by region."""
    cleaned = lookup_join(clean_doses(doses, "seq"), regions, "state").select(
        "seq", "state", "vaccine", "region"
    )
    published = publish_table(cleaned, f"{folder}/clean_doses", partition_by=["region"])
    log.info(
        "%d dose records before cleaning, %d after", doses.count(), published.count()
    )
    return published


def validate_doses(doses: DataFrame, regions: DataFrame) -> DataFrame:
    """Add typed ``state``, ``age``, ``birth_date`` and ``dose_date``, and list failed checks in ``problems``."""
    valid_states = broadcast_if_small(regions.select("state"))
    dates = {
        "birth_date": parse_date("paciente_nascimento"),
        "dose_date": parse_date("vacina_data"),
    }
    checks = {name: F.col(name).isNull() for name in _TYPED_COLUMNS} | {
        "vaccine": ~is_filled("vacina_nome"),
        "future_dose": F.col("dose_date") > utc_date("received_at"),
    }
    failure_labels = [
        F.when(failed, name).otherwise("") for name, failed in checks.items()
    ]
    return (
        doses.join(valid_states, upper_key("paciente_uf") == F.col("state"), "left")
        .withColumns({"age": parse_age("paciente_idade"), **dates})
        .withColumns(
            {
                name: F.when(F.col(name) > PLACEHOLDER_DATE, F.col(name))
                for name in dates
            }
        )
        .withColumn("problems", F.array_remove(F.array(*failure_labels), ""))
    )


def typed_doses_table(doses: DataFrame, regions: DataFrame, folder: str) -> DataFrame:
    """Parse, validate and write every record, and return the typed columns of both valid and invalid rows.

    Valid rows are written to ``typed_doses``. Invalid rows are written to ``quarantined_doses``, with their
    raw values and ``problems``.
    """
    validated = validate_doses(doses, regions)
    is_valid = F.size("problems") == 0
    typed = publish_table(
        validated.filter(is_valid).select("seq", *_TYPED_COLUMNS),
        f"{folder}/typed_doses",
    )
    quarantined = publish_table(
        validated.filter(~is_valid), f"{folder}/quarantined_doses"
    )

    problem_counts = group_count(
        quarantined.select(F.explode("problems").alias("problem")), ["problem"]
    )
    log.info("Rows per problem: %s", dict(sorted(problem_counts.collect())))
    valid_records = typed.withColumn("problems", F.array().cast("array<string>"))
    return valid_records.union(quarantined.select(valid_records.columns)).withColumn(
        "valid", is_valid
    )


def sorted_dose_register(doses: DataFrame, folder: str) -> DataFrame:
    """Write all usable doses to ``register``, with global and per-state row numbers.

    Rows are sorted by state, vaccine, ``received_at`` descending and ``seq``. File name order matches row order.
    """
    register = number_rows(
        clean_doses(doses, "seq", "received_at"),
        ["state", "vaccine", "-received_at", "seq"],
    )
    state_offsets = checkpoint(
        register.groupBy("state").agg(F.min("position").alias("state_start"))
    )
    if fits_broadcast(state_offsets):
        ordered = register.join(F.broadcast(state_offsets), "state")
    else:
        ordered = checkpoint(register.join(state_offsets, "state")).orderBy("position")
    state_position = (F.col("position") - F.col("state_start") + 1).alias(
        "state_position"
    )
    result = ordered.select(
        "seq", "state", "vaccine", "received_at", "position", state_position
    )
    return publish_table(result, f"{folder}/register")
