"""Per-state breakdowns of the ranking's dose counts. States and vaccines are cleaned with the default rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.campaign import (
    BOOSTER,
    FIRST_DOSE,
    SECOND_DOSE,
    SINGLE_DOSE,
    UNKNOWN_LABEL,
)
from dosetally.functions.text import trim_white_space
from dosetally.functions.values import age_band, first_match, percent, sum_if
from dosetally.operators.aggregates import (
    group_collect,
    group_count,
    group_sum,
    share_of_group,
    share_of_total,
)
from dosetally.operators.joins import lookup_join
from dosetally.operators.ranking import TOP_N, rank_in_group, top_n_with_ties
from dosetally.plans.ranking.rules import (
    DEFAULT,
    FIRST_SEEN,
    PAIR,
    count_raw_pairs,
    dose_counts,
)
from dosetally.workspace import checkpoint


def state_vaccine_ranks(doses: DataFrame) -> DataFrame:
    """Return the count, rank, and share of state and total doses for each state and vaccine."""
    ranked = rank_in_group(checkpoint(dose_counts(doses)), ["state"], "count")
    return share_of_total(
        share_of_group(ranked, ["state"], "count", "state_pct"), "count", "total_pct"
    )


def state_vaccine_lists(doses: DataFrame) -> DataFrame:
    """Return one row per state listing its vaccines and counts, largest first, using the first-seen rules."""
    pairs = FIRST_SEEN.clean(
        count_raw_pairs(doses, "paciente_uf", "vacina_nome", "seq")
    )
    counts = pairs.groupBy(*PAIR).agg(
        F.sum("count").alias("count"), F.min("first_seen").alias("first_seen")
    )
    return group_collect(counts, ["state"], "vaccine", "count", "first_seen").toDF(
        "state", "doses", "vaccines"
    )


def top_vaccines_by_age_band(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` vaccines, including ties, per state and age band, with their share of its doses."""
    keys = ["state", "age_band"]
    shares = share_of_group(
        dose_counts(doses, age_band=age_band("paciente_idade")), keys, "count"
    )
    return top_n_with_ties(shares, keys, "count", n).select(
        *keys, "vaccine", "count", "rank", "share_pct"
    )


def dose_type_matrix(doses: DataFrame) -> DataFrame:
    """Pivot the counts per state and vaccine into columns for first, second, single, booster and other doses."""
    dose = trim_white_space("dose")
    dose_types = {
        "first_doses": dose == FIRST_DOSE,
        "second_doses": dose == SECOND_DOSE,
        "single_doses": dose == SINGLE_DOSE,
        "boosters": dose.endswith(BOOSTER),
        "other_doses": F.lit(True),
    }
    dose_type_aggs = [
        sum_if(F.col("kind") == dose_type, "count").alias(dose_type)
        for dose_type in dose_types
    ]
    return (
        dose_counts(doses, dose="vacina_dose")
        .withColumn("kind", first_match(dose_types))
        .groupBy(*PAIR)
        .agg(*dose_type_aggs, F.sum("count").alias("total"))
    )


def home_versus_facility_leaders(doses: DataFrame) -> DataFrame:
    """Compare each state's top vaccine by patient residence with its top vaccine by facility location."""
    counts = group_count(doses, ["paciente_uf", "local_uf", "vacina_nome"]).toDF(
        "home", "facility", "vaccine", "count"
    )
    unpivoted = DEFAULT.clean(
        counts.unpivot(["vaccine", "count"], ["home", "facility"], "side", "state")
    )
    leader_aggs = []
    for side in ("home", "facility"):
        leader = F.min(
            F.when(F.col("side") == side, F.struct(-F.col("count"), "vaccine", "count"))
        )
        leader_aggs += [
            leader["vaccine"].alias(f"{side}_vaccine"),
            leader["count"].alias(f"{side}_count"),
        ]
    return (
        group_sum(unpivoted, ["side", *PAIR], "count", drop_null_keys=False)
        .groupBy("state")
        .agg(*leader_aggs)
        .withColumn(
            "same_leader", F.col("home_vaccine").eqNullSafe(F.col("facility_vaccine"))
        )
    )


def region_dose_rollup(doses: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up dose counts by vaccine, state, region and grand total, each with its share of the parent level."""
    counts = lookup_join(dose_counts(doses), regions, "state").fillna(
        UNKNOWN_LABEL, "region"
    )
    rollup = counts.rollup("region", *PAIR).agg(
        F.sum("count").alias("count"), F.bit_count(F.grouping_id()).alias("height")
    )
    level = F.col("height")
    parent_window = Window.partitionBy(
        level, F.when(level < 2, F.col("region")), F.when(level < 1, F.col("state"))
    )
    return rollup.select(
        F.get(F.lit(["vaccine", "state", "region", "total"]), level).alias("level"),
        "region",
        *PAIR,
        "count",
        percent("count", F.sum("count").over(parent_window)).alias("parent_pct"),
    )
