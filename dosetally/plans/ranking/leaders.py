"""The top vaccine in each state (its leader), and each region's share of the leaders' doses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.display import (
    OTHER_COLOR,
    REGION_COLORS,
    concat_label,
    format_share,
    lookup_or_default,
)
from dosetally.functions.text import is_filled, upper_key
from dosetally.functions.values import sum_if
from dosetally.operators.aggregates import (
    grand_total,
    group_count,
    group_sum,
    share_of_total,
)
from dosetally.operators.joins import lookup_join
from dosetally.operators.ranking import dedupe_by_key, sort_rows, top_k, top_n_exact
from dosetally.plans.ranking.rules import dose_counts
from dosetally.workspace import checkpoint

TOP_N_LEADERS = 20


def leading_vaccines(counts: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest ``count`` per group of ``keys``, breaking ties by ascending vaccine name."""
    return dedupe_by_key(counts, keys, [F.desc("count"), "vaccine"])


def group_leaders(
    ranking: DataFrame, region_dim: DataFrame, k: int = TOP_N_LEADERS
) -> DataFrame:
    """Return the top ``k`` state leaders by descending count, with their region, bar label and colour.

    ``ranking`` is any table of ``(state, vaccine, count)``. States with no match in ``region_dim`` are retained.
    """
    top_leaders = top_k(leading_vaccines(ranking, "state"), ["-count", "state"], k)
    sorted_leaders = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "state", "vaccine", "count"))
    )
    numbered = (
        top_leaders.agg(sorted_leaders.alias("leaders"))
        .select(F.posexplode("leaders"))
        .select(
            (F.col("pos") + 1).alias("position"),
            "col.state",
            "col.vaccine",
            "col.count",
        )
    )
    bars = lookup_join(numbered, region_dim, "state").select(
        *numbered.columns,
        "region",
        concat_label("state", "vaccine").alias("label"),
        lookup_or_default("region", REGION_COLORS, OTHER_COLOR).alias("color"),
    )
    return sort_rows(bars, "position")


def region_shares(ranking: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Return ``(region, count, share_pct, share_label)`` over all state leaders, ordered by descending count.

    Only each state's top vaccine is counted. States without a region are excluded from both the output and the total.
    """
    leaders = ranking.groupBy("state").agg(F.max("count").alias("count"))
    region_counts = checkpoint(
        group_sum(lookup_join(leaders, region_dim, "state"), ["region"], "count")
    )
    label = format_share("count", grand_total(region_counts, "count"))
    return sort_rows(
        share_of_total(region_counts, "count").withColumn("share_label", label),
        "-count",
        "region",
    )


def state_leaders(
    doses: DataFrame, regions: DataFrame, k: int = TOP_N_LEADERS
) -> DataFrame:
    """Compute :func:`group_leaders` from dose records under the default rules."""
    return group_leaders(dose_counts(doses), regions, k)


def region_leader_shares(doses: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute :func:`region_shares` from dose records under the default rules."""
    return region_shares(dose_counts(doses), regions)


def leader_margins(doses: DataFrame) -> DataFrame:
    """Compute each state leader's margin over the runner-up, and whether unlabelled records could overturn it.

    The ranking drops records without a label. ``is_certain`` is true if the leader would still be ahead with
    all of them assigned to the runner-up.
    """
    is_leader = F.col("position") == 1
    is_runner_up = F.col("position") == 2
    margins = (
        top_n_exact(dose_counts(doses), ["state"], "count", "vaccine", 2)
        .groupBy("state")
        .agg(
            F.max(F.when(is_leader, F.col("vaccine"))).alias("leader"),
            F.max(F.when(is_runner_up, F.col("vaccine"))).alias("runner_up"),
            (sum_if(is_leader, "count") - sum_if(is_runner_up, "count")).alias(
                "margin"
            ),
        )
    )
    unlabelled_counts = group_count(
        doses.filter(~is_filled("vacina_nome")), [upper_key("paciente_uf")]
    )
    return (
        margins.join(unlabelled_counts.toDF("state", "unlabelled"), "state", "left")
        .fillna(0, "unlabelled")
        .withColumn("is_certain", F.col("margin") > F.col("unlabelled"))
    )


def partial_download_leaders(doses: DataFrame) -> DataFrame:
    """Return each state's leader for a download truncated at 10%, 20% and so on.

    Exports are roughly in date order and vaccine availability changed over time, so a truncated download
    is a biased sample. ``is_final`` is true if its leader matches that of the full download. The percentages
    are equal-width buckets over the range of ``seq``, the load order.
    """
    bounds = doses.agg(
        F.struct(F.min("seq").alias("first"), F.max("seq").alias("last"))
    ).scalar()
    bucket = (
        F.floor(
            (F.col("seq") - bounds["first"])
            * 10.0
            / (bounds["last"] - bounds["first"] + 1)
        ).cast("int")
        + 1
    )
    bucketed = dose_counts(doses.withColumn("tenth", bucket), tenth="tenth")
    exploded = bucketed.withColumn(
        "download_pct",
        F.explode(F.sequence(F.col("tenth") * 10, F.lit(100), F.lit(10))),
    )
    counts = group_sum(
        exploded, ["state", "download_pct", "vaccine"], "count", drop_null_keys=False
    )
    final_leader = F.max_by("vaccine", "download_pct").over(Window.partitionBy("state"))
    return leading_vaccines(counts, "state", "download_pct").withColumn(
        "is_final", F.col("vaccine") == final_leader
    )
