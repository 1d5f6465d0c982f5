"""Data quality profiles of the raw input and of the records dropped by the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.functions.labels import (
    extract_label_delimited,
    extract_label_regex,
    extract_label_regex_trimmed,
)
from dosetally.functions.text import (
    MISSING_MARKERS,
    default_if_empty,
    strip_padding,
    strip_quotes,
    trim_white_space,
    upper_key,
)
from dosetally.functions.values import first_match, sum_if
from dosetally.operators.aggregates import group_count, share_of_total
from dosetally.operators.joins import broadcast_if_small
from dosetally.plans.ranking.rules import RULE_SETS, count_raw_pairs
from dosetally.workspace import checkpoint


def vaccine_label_map(doses: DataFrame) -> DataFrame:
    """Return each raw vaccine label with its dose count, its name under each rule set, and whether the names match."""
    labelled = doses.filter(F.col("vacina_nome").isNotNull())
    label_exprs = {
        "label_default": extract_label_regex("raw_label"),
        "label_trimmed": extract_label_regex_trimmed("raw_label"),
        "label_delimited": extract_label_delimited("raw_label"),
    }
    default, trimmed, delimited = map(F.col, label_exprs)
    return (
        group_count(labelled, [F.col("vacina_nome").alias("raw_label")], "doses")
        .withColumns(label_exprs)
        .withColumn("agree", default.eqNullSafe(trimmed) & (default == delimited))
    )


def missing_value_profile(doses: DataFrame) -> DataFrame:
    """Profile each export column: row counts by missing-value category, distinct count and maximum length.

    The table is scanned once. Values are aggregated first, so each distinct value is classified only once.
    """
    value = F.col("value")
    categories = {
        "nulls": value.isNull(),
        "empties": value == "",
        "only_quotes": strip_quotes(value) == "",
        "only_space": trim_white_space(value) == "",
        "markers": value.isin(*MISSING_MARKERS),
        "filled": F.lit(True),
    }
    counts = group_count(
        doses.unpivot([], list(EXPORT_COLUMNS), "column_name", "value"),
        ["column_name", "value"],
    )
    all_columns = doses.sparkSession.tvf.explode(F.lit(list(EXPORT_COLUMNS))).toDF(
        "column_name"
    )
    return (
        counts.withColumn("kind", first_match(categories))
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *[
                sum_if(F.col("kind") == category, "count").alias(category)
                for category in categories
            ],
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def cleaning_losses_by_source(doses: DataFrame) -> DataFrame:
    """Count the records from each source system and how many of them each rule set retains."""
    source = default_if_empty("sistema_origem", "").alias("source")
    pairs = checkpoint(
        count_raw_pairs(doses, "paciente_uf", "vacina_nome", by=[source])
    )
    counts = pairs.select("source", F.col("count").alias("records"))
    for rules in RULE_SETS:
        valid_counts = rules.clean(pairs).select(
            "source", F.col("count").alias(f"kept_{rules.name}")
        )
        counts = counts.unionByName(valid_counts, allowMissingColumns=True)
    return counts.groupBy("source").agg(
        *[F.sum(F.zeroifnull(name)).alias(name) for name in counts.columns[1:]]
    )


def unknown_state_codes(doses: DataFrame, regions: DataFrame) -> DataFrame:
    """Return state codes missing from ``regions``, which regional reports drop, with any suggested correction."""
    state_counts = checkpoint(
        doses.groupBy(
            upper_key(default_if_empty("paciente_uf", "")).alias("state")
        ).agg(F.count("*").alias("doses"), F.min("seq").alias("first_seq"))
    )
    valid_states = broadcast_if_small(regions.select("state"))
    return (
        share_of_total(state_counts, "doses")
        .join(valid_states, "state", "left_anti")
        .join(
            valid_states.toDF("suggestion"),
            strip_padding("state") == F.col("suggestion"),
            "left",
        )
        .select("state", "doses", "share_pct", "first_seq", "suggestion")
    )
