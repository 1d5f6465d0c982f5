"""Probabilistically match dose history fragments among people with the same birth date and home municipality.

An orphan (the ``stray`` column) is a fragment that starts after the first step of the schedule. An open slot is a
missing step after one of the doses of a ``host`` fragment. Each orphan is scored against all open slots in its
block. To avoid pairwise comparison, equivalent slots are counted and scored as a group for each subset of fields
on which they may agree.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.campaign import DOSE_STEPS
from dosetally.operators.joins import as_lookup, lookup_join
from dosetally.operators.ranking import dedupe_by_key
from dosetally.workspace import checkpoint_as_table

_BLOCKING_KEYS = ["birth_date", "sex", "ethnic_group", "home", "step"]
_TRANSITION_KEYS = ["earlier_step", "earlier_product", "step"]
# Target number of orphans per salt for a skewed join key. The key's open slots are replicated to every salt.
_ORPHANS_PER_SALT = 256

# (agreement, disagreement) weights per field, as log-odds that two doses belong to the same person.
_FIELD_WEIGHTS = {
    "facility": (3.0, -1.0),
    "postcode": (1.1, -2.3),
    "priority_group": (0.5, -4.0),
}
_SECOND_DOSE_PRODUCT_WEIGHTS = (1.3, -2.5)
# A dose missing between two others was almost certainly given; one after the last recorded dose may not have been.
_GAP_WEIGHT = 2.5
# Approximate number of weeks over which unrelated people of the same age receive the same schedule step.
_RANDOM_MATCH_WEEKS = 26
_MIN_MATCH_PROBABILITY = 0.85


def continuation_links(fragments: DataFrame) -> DataFrame:
    """Return high-probability ``(stray, host)`` links, with at most one orphan per open slot.

    ``fragments`` is a materialised table of ``first_seq``, demographics and ``doses`` (dated doses in step order).
    Scoring follows Fellegi and Sunter (1969), with the dose interval distribution estimated from the fragments.
    The more open slots a block has, the more evidence is needed to rule out that the orphan matches none of them.
    """
    intervals = checkpoint_as_table(_interval_distribution(fragments))
    first_dose = F.get("doses", 0)
    orphans = fragments.filter(first_dose["step"] > 1).withColumns(
        {"home": first_dose["home"], "step": first_dose["step"]}
    )
    orphans = orphans.select(
        F.col("first_seq").alias("stray"), *_BLOCKING_KEYS, "doses"
    ).dropna()
    orphans = checkpoint_as_table(orphans.filter(_is_in_date_order(F.col("doses"))))
    slots = checkpoint_as_table(
        _open_slots(fragments).join(orphans, _BLOCKING_KEYS, "left_semi")
    )
    block_sizes = (
        slots.groupBy(*_BLOCKING_KEYS, "is_gap")
        .count()
        .groupBy(*_BLOCKING_KEYS)
        .agg(F.max("count").alias("crowd"))
    )

    weeks = F.floor(F.datediff(first_dose["day"], "earlier_day") / 7)
    candidates = _with_slot_counts(orphans, slots).filter(_schedules_are_compatible())
    with_intervals = lookup_join(
        candidates.withColumn("weeks", weeks), intervals, [*_TRANSITION_KEYS, "weeks"]
    )
    subset_odds, incremental_odds = _match_odds(first_dose)
    best = with_intervals.groupBy("stray", *_BLOCKING_KEYS).agg(
        F.max(F.struct(subset_odds.alias("odds"), "host")).alias("best"),
        F.sum(incremental_odds * F.col("openings")).alias("all_odds"),
    )
    probability = F.col("best.odds") / (F.col("all_odds") + F.col("crowd"))
    matches = (
        best.join(as_lookup(block_sizes), _BLOCKING_KEYS)
        .filter(probability >= _MIN_MATCH_PROBABILITY)
        .select("stray", "step", "best.*")
    )
    return dedupe_by_key(matches, ["host", "step"], [F.desc("odds"), "stray"]).select(
        "stray", "host"
    )


def _interval_distribution(fragments: DataFrame) -> DataFrame:
    """Return the smoothed ``share`` of each interval length in ``weeks``, per dose-to-dose transition."""
    follow_ups = fragments.select(
        "doses", F.posexplode("doses").alias("at", "dose")
    ).filter(F.col("at") > 0)
    earlier = F.get("doses", F.col("at") - 1)
    weeks = F.floor(F.datediff("dose.day", earlier["day"]) / 7)
    counts = follow_ups.groupBy(
        *_earlier_dose_keys(earlier), "dose.step", weeks.alias("weeks")
    ).count()
    transition_window = Window.partitionBy(*_TRANSITION_KEYS)
    share = F.col("count") / (
        F.sum("count").over(transition_window) + _RANDOM_MATCH_WEEKS
    )
    return counts.select(*_TRANSITION_KEYS, "weeks", share.alias("share"))


def _earlier_dose_keys(earlier: Column) -> list[Column]:
    return [
        earlier["step"].alias("earlier_step"),
        F.coalesce(earlier["product"], F.lit("")).alias("earlier_product"),
    ]


def _open_slots(fragments: DataFrame) -> DataFrame:
    """Return one row per step missing from a fragment, looking up to two steps past each dose."""
    earlier = F.col("earlier")
    exploded = fragments.withColumn("earlier", F.explode("doses")).select(
        "*", "earlier.home", *_earlier_dose_keys(earlier)
    )
    next_recorded_step = F.array_min(
        F.filter("doses.step", lambda step: step > F.col("earlier_step"))
    )
    slots = exploded.withColumn(
        "step", F.explode(F.array(F.col("earlier_step") + 1, F.col("earlier_step") + 2))
    )
    slots = slots.filter(
        F.col("step")
        < F.coalesce(next_recorded_step, F.lit(max(DOSE_STEPS.values()) + 1))
    )
    host_columns = [
        F.col("first_seq").alias("host"),
        F.col("doses").alias("host_doses"),
        next_recorded_step.isNotNull().alias("is_gap"),
    ]
    return slots.select(
        *host_columns, *_BLOCKING_KEYS, *_TRANSITION_KEYS[:-1], "earlier"
    )


def _with_slot_counts(orphans: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per orphan, subset of ``agreed`` fields, and matching group of equivalent slots in its block.

    ``openings`` is the group size. ``host`` is null for groups of several slots, as none can be the unique best match.
    """
    join_keys = [*_BLOCKING_KEYS, "agreed"]
    earlier = F.col("earlier")
    slot_attributes = [
        *_TRANSITION_KEYS[:-1],
        "is_gap",
        earlier["day"].alias("earlier_day"),
        F.struct(
            *(
                earlier[field].isNotNull().alias(field)
                for field in [*_FIELD_WEIGHTS, "product"]
            )
        ).alias("known"),
        _schedule(
            F.filter("host_doses", lambda dose: dose["step"] > F.col("step"))
        ).alias("following"),
    ]
    slot_subsets = slots.filter(_is_in_date_order(F.col("host_doses"))).withColumn(
        "agreed", _explode_field_subsets(earlier)
    )
    counts = slot_subsets.select("host", *join_keys, *slot_attributes)
    counts = counts.groupBy(*counts.columns[1:]).agg(
        F.count("*").alias("openings"),
        F.when(F.count("*") == 1, F.min("host")).alias("host"),
    )

    orphan_subsets = orphans.withColumn(
        "agreed", _explode_field_subsets(F.get("doses", 0))
    )
    salts_per_key = orphan_subsets.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _ORPHANS_PER_SALT).alias("salts")
    )
    hot_keys = as_lookup(salts_per_key.filter("salts > 1"))
    num_salts = F.coalesce("salts", F.lit(1))
    orphan_subsets = (
        orphan_subsets.join(hot_keys, join_keys, "left")
        .withColumn("salt", F.pmod(F.xxhash64("stray"), num_salts))
        .drop("salts")
    )
    counts = counts.join(hot_keys, join_keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return orphan_subsets.join(counts.drop("salts").hint("merge"), [*join_keys, "salt"])


def _explode_field_subsets(dose: Column) -> Column:
    """Explode to one struct per subset of the dose's non-null comparison fields, with the other fields null."""
    choices = [
        (dose[field].alias(field), F.lit(None).alias(field)) for field in _FIELD_WEIGHTS
    ]
    return F.explode(
        F.array_distinct(F.array(*(F.struct(*fields) for fields in product(*choices))))
    )


def _schedule(doses: Column) -> Column:
    return F.transform(
        doses,
        lambda dose: F.struct(dose["step"].alias("step"), dose["day"].alias("day")),
    )


def _is_in_date_order(doses: Column) -> Column:
    return doses["day"] == F.sort_array(doses["day"])


def _schedules_are_compatible() -> Column:
    """Check that the orphan and host share no steps and that their combined doses are in date order."""
    combined = F.sort_array(F.concat(_schedule(F.col("doses")), "following"))
    is_later = F.get("doses", 0)["day"] >= F.col("earlier_day")
    return (
        is_later
        & ~F.arrays_overlap("doses.step", "following.step")
        & _is_in_date_order(combined)
    )


def _match_odds(orphan_dose: Column) -> tuple[Column, Column]:
    """Return the odds of a slot that agrees on exactly the ``agreed`` fields, and that subset's incremental odds.

    A slot is joined once for every subset of the fields it agrees on. Its true odds equal both the maximum
    of the subset odds and the sum of the incremental odds.
    """
    same_product = F.col("earlier_product") == orphan_dose["product"]
    agree_weight, disagree_weight = _SECOND_DOSE_PRODUCT_WEIGHTS
    use_product = (orphan_dose["step"] == 2) & F.col("known.product")
    product_weight = (
        F.when(use_product & same_product, agree_weight)
        .when(use_product & ~same_product, disagree_weight)
        .otherwise(0)
    )
    interval_weight = F.log(
        F.greatest(F.col("share") * _RANDOM_MATCH_WEEKS, F.lit(0.02))
    )
    log_odds = log_increment = (
        product_weight + interval_weight + F.col("is_gap").cast("int") * _GAP_WEIGHT
    )
    for field, (agree_weight, disagree_weight) in _FIELD_WEIGHTS.items():
        is_agreed = F.col("agreed")[field].isNotNull()
        penalty = F.when(
            F.col("known")[field] & orphan_dose[field].isNotNull(), disagree_weight
        ).otherwise(0)
        log_odds += F.when(is_agreed, agree_weight).otherwise(penalty)
        log_increment += F.when(
            is_agreed, math.log(math.exp(agree_weight) - math.exp(disagree_weight))
        ).otherwise(penalty)
    return F.exp(log_odds), F.exp(log_increment)
