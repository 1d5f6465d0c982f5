"""Impute invalid states and correct misspelled labels so the affected doses count towards the ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName
from dosetally.functions.labels import extract_label_regex
from dosetally.functions.text import strip_padding, trim_white_space, upper_key
from dosetally.functions.values import sum_if
from dosetally.operators.aggregates import group_count, group_sum
from dosetally.operators.components import with_component
from dosetally.operators.filters import drop_empty
from dosetally.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from dosetally.operators.ranking import TOP_N, top_n_with_ties
from dosetally.operators.spelling import single_edit_pairs, text_digest
from dosetally.plans.ranking.rules import count_raw_pairs
from dosetally.workspace import checkpoint

# For shorter names, an edit distance of 1 often indicates a different name rather than a typo.
MIN_LINKED_LENGTH = 5


def top_vaccines_repaired_states(
    doses: DataFrame, regions: DataFrame, municipalities: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Rank vaccines after imputing invalid states from the home municipality, falling back to the facility.

    ``repaired`` counts the doses whose state was imputed from either source.
    """
    raw_counts = group_count(
        drop_empty(doses, ["vacina_nome"]),
        ["paciente_uf", "paciente_municipio_codigo", "local_uf", "vacina_nome"],
    )
    home_states = municipalities.select("municipality_code", "state").toDF(
        "paciente_municipio_codigo", "home_state"
    )
    candidates = {
        "given": upper_key(strip_padding("paciente_uf")),
        "by_home": F.col("home_state"),
        "by_facility": upper_key(strip_padding("local_uf")),
    }
    valid_states = broadcast_if_small(regions.select("state"))
    enriched = lookup_join(raw_counts, home_states, "paciente_municipio_codigo")
    for name, candidate in candidates.items():
        enriched = enriched.join(
            valid_states.toDF(name), candidate == F.col(name), "left"
        )
    counts = (
        enriched.withColumn("state", F.coalesce(*candidates))
        .filter(F.col("state").isNotNull())
        .groupBy("state", extract_label_regex("vacina_nome").alias("vaccine"))
        .agg(
            F.sum("count").alias("count"),
            sum_if(F.col("given").isNull(), "count").alias("repaired"),
        )
    )
    return top_n_with_ties(counts, ["state"], "count", n)


def normalise_label(col: ColumnOrName) -> Column:
    """Extract the vaccine name from a raw label, uppercased and trimmed so that only spelling differences remain."""
    return trim_white_space(extract_label_regex(upper_key(col)))


def label_spelling_groups(doses: DataFrame) -> DataFrame:
    """Cluster vaccine names into connected components at edit distance 1, taking the most frequent as canonical."""
    raw_counts = group_count(doses, ["vacina_nome"], "doses").withColumn(
        "label", normalise_label("vacina_nome")
    )
    labels = drop_empty(
        checkpoint(group_sum(raw_counts, ["label"], "doses", drop_null_keys=False)),
        ["label"],
    )
    edges = single_edit_pairs(
        labels.filter(F.length("label") >= MIN_LINKED_LENGTH), "label"
    )
    return with_group_aggregates(
        with_component(
            labels.withColumn("id", text_digest(F.col("label"))), "id", edges
        ),
        "component",
        F.min_by("label", F.struct(-F.col("doses"), "label")).alias("canonical"),
        F.count("*").alias("group_labels"),
        F.sum("doses").alias("group_doses"),
    ).drop("component", "id")


def top_vaccines_respelled(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank vaccines after mapping each name to its canonical spelling, keeping ties.

    ``respelled`` counts the doses whose vaccine name was corrected.
    """
    raw_counts = drop_empty(
        count_raw_pairs(doses, "paciente_uf", "vacina_nome"), ["state"]
    )
    pairs = raw_counts.select(
        upper_key("state").alias("state"),
        normalise_label("vaccine").alias("label"),
        "count",
    )
    is_typo = F.col("label") != F.col("canonical")
    counts = (
        pairs.join(label_spelling_groups(doses), "label")
        .groupBy("state", F.col("canonical").alias("vaccine"))
        .agg(F.sum("count").alias("count"), sum_if(is_typo, "count").alias("respelled"))
    )
    return top_n_with_ties(counts, ["state"], "count", n)
