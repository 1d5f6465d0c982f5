"""Link records that belong to the same person when patient ids are unreliable.

1. Split. An id is flagged as shared if its records disagree too much on birth date, sex, residence and dose history;
   a single typo or address change is not enough. Each dose with a shared or missing id starts as its own fragment.
   Every other id forms one fragment, using its most frequent values.
2. Block. Fragments that agree on birth date, sex, ethnic group and home municipality form a block, and
   those that also share a postcode form a smaller one.
3. Match. Within a block of any size, a fragment that starts in the middle of the schedule is linked to the one
   whose history it continues with high probability; see :mod:`dosetally.plans.patients.continuations`.
4. Link. A block's remaining fragments are merged if the block's doses form one consistent history: no schedule step
   appears in two fragments on different days, and the steps are in date order. Two neighbours with the same
   birth date each have a first dose, so they are not merged.

Matching aggregates equivalent histories, so its cost per fragment grows with the number of distinct dose
transitions and dates in the block. No other step compares the fragments of a block pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import DOSE_STEPS, PLACEHOLDER_DATE
from dosetally.functions.text import is_filled, upper_key
from dosetally.functions.values import dose_step, parse_date
from dosetally.operators.components import with_component
from dosetally.operators.filters import drop_empty, drop_nulls, nullify_tokens
from dosetally.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from dosetally.plans.patients.continuations import continuation_links
from dosetally.workspace import checkpoint, checkpoint_as_table

_STEPS = sorted(set(DOSE_STEPS.values()))
_DEMOGRAPHIC_COLUMNS = ["birth_date", "sex", "ethnic_group"]
_BLOCKING_KEYS = [*_DEMOGRAPHIC_COLUMNS, "home", "postcode"]
_DOSE_COLUMNS = [
    "step",
    "day",
    "home",
    "postcode",
    "facility",
    "product",
    "priority_group",
]

# Weight of each type of disagreement within an id, and the total score at which the id is flagged as shared.
_DISAGREEMENT_WEIGHTS = {
    "other_birth_date": 4,
    "birth_date_slip": 2,
    "sex": 2,
    "course_begun_twice": 2,
    "home": 1,
}
_SHARED_ID_THRESHOLD = 4


def patient_record_linkage(doses: DataFrame) -> DataFrame:
    """Return ``(seq, paciente_id, person_id, shared_id, personal_ids)`` for each record.

    ``person_id`` is the smallest ``seq`` of the person's records. ``shared_id`` flags a patient id used
    by multiple people, and ``personal_ids`` counts the unshared ids linked to the person.
    """
    records = _with_fragments(_identifying_values(doses))
    fragments = checkpoint_as_table(_summarise_fragments(records))
    fragment_to_person = lookup_join(
        fragments, checkpoint(_linked_people(fragments)), "first_seq"
    ).select(
        "fragment",
        F.coalesce("person_id", "first_seq").alias("person_id"),
        F.coalesce("personal_ids", F.col("personal_id").cast("bigint")).alias(
            "personal_ids"
        ),
    )
    return records.join(fragment_to_person, "fragment").select(
        "seq", "paciente_id", "person_id", "shared_id", "personal_ids"
    )


def _identifying_values(doses: DataFrame) -> DataFrame:
    birth_date, dose_date = (
        parse_date(name) for name in ("paciente_nascimento", "vacina_data")
    )
    sex = upper_key("paciente_sexo")
    normalised = doses.select(
        "seq",
        "document_id",
        "paciente_id",
        F.when(birth_date > PLACEHOLDER_DATE, birth_date).alias("birth_date"),
        F.when(sex.isin("F", "M"), sex).alias("sex"),
        F.col("paciente_raca_codigo").alias("ethnic_group"),
        F.col("paciente_municipio_codigo").alias("home"),
        F.col("paciente_cep").alias("postcode"),
        F.col("local_codigo").alias("facility"),
        F.col("vacina_codigo").alias("product"),
        F.col("vacina_grupo_codigo").alias("priority_group"),
        dose_step("vacina_dose").alias("step"),
        F.when(dose_date > PLACEHOLDER_DATE, dose_date).alias("day"),
    )
    return nullify_tokens(normalised, ["ethnic_group", *_DOSE_COLUMNS[2:]])


def _shared_ids(records: DataFrame) -> DataFrame:
    """Return ids used by multiple people. Pre-aggregating by birth date bounds the number of rows per id."""
    compared = {
        "sex": F.ascii("sex"),
        "home": F.xxhash64("home"),
        "document_id": F.xxhash64("document_id"),
    }
    compared = {
        name: F.when(F.col(name).isNotNull(), value) for name, value in compared.items()
    }
    compared["course_begun_twice"] = F.when(F.col("step") == 1, F.col("day"))
    by_birth_date = (
        drop_empty(records, ["paciente_id"])
        .groupBy("paciente_id", "birth_date")
        .agg(
            F.count("birth_date").alias("records"),
            *[
                agg(value).alias(f"{agg.__name__}_{name}")
                for name, value in compared.items()
                for agg in (F.min, F.max)
            ],
        )
    )
    conflicts = {
        name: F.min(f"min_{name}") != F.max(f"max_{name}") for name in compared
    }

    min_dob = F.min("birth_date")
    max_dob = F.max("birth_date")
    num_birth_dates = F.count("birth_date")
    day_month_swapped = (F.day(min_dob) == F.month(max_dob)) & (
        F.month(min_dob) == F.day(max_dob)
    )
    is_similar = (F.year(min_dob) == F.year(max_dob)) & (
        day_month_swapped
        | (F.day(min_dob) == F.day(max_dob))
        | (F.month(min_dob) == F.month(max_dob))
    )
    has_single_outlier = (F.sum("records") - F.max("records") == 1) & (
        F.max("records") > 1
    )
    conflicts["birth_date_slip"] = (num_birth_dates == 2) & (
        is_similar | has_single_outlier
    )
    conflicts["other_birth_date"] = (num_birth_dates > 1) & ~conflicts[
        "birth_date_slip"
    ]
    score = sum(
        F.when(conflicts[name], weight).otherwise(0)
        for name, weight in _DISAGREEMENT_WEIGHTS.items()
    )
    only_corrections = conflicts["document_id"].eqNullSafe(False)
    is_shared = (score >= _SHARED_ID_THRESHOLD) & ~only_corrections
    return (
        by_birth_date.groupBy("paciente_id")
        .agg(is_shared.alias("shared_id"))
        .filter("shared_id")
    )


def _with_fragments(records: DataFrame) -> DataFrame:
    fragment_key = (
        F.when(F.col("personal_id"), F.concat(F.lit("patient "), "paciente_id"))
        .when(is_filled("document_id"), F.concat(F.lit("document "), "document_id"))
        .otherwise(F.concat(F.lit("record "), "seq"))
    )
    return (
        lookup_join(records, checkpoint_as_table(_shared_ids(records)), "paciente_id")
        .fillna(False, "shared_id")
        .withColumn("personal_id", is_filled("paciente_id") & ~F.col("shared_id"))
        .withColumn("fragment", fragment_key)
    )


def _summarise_fragments(records: DataFrame) -> DataFrame:
    """Return each fragment's most frequent demographics, first and latest address, steps and dated ``doses``."""
    step, residence = F.col("step"), F.col("home")
    address = F.struct(residence, "postcode")
    address_seq = F.when(residence.isNotNull(), F.col("seq"))
    earliest_doses = [
        F.min(
            F.when(
                (step == step_no) & F.col("day").isNotNull(), F.struct(*_DOSE_COLUMNS)
            )
        )
        for step_no in _STEPS
    ]
    fragments = records.groupBy("fragment", "personal_id").agg(
        F.min("seq").alias("first_seq"),
        *[
            F.mode(column, deterministic=True).alias(column)
            for column in _DEMOGRAPHIC_COLUMNS
        ],
        F.min_by(address, address_seq).alias("first_address"),
        F.max_by(address, address_seq).alias("last_address"),
        *[F.bool_or(step == step_no).alias(f"has_{step_no}") for step_no in _STEPS],
        *[
            F.min(F.when(step == step_no, F.col("day"))).alias(f"day_{step_no}")
            for step_no in _STEPS
        ],
        F.array_compact(F.array(*earliest_doses)).alias("doses"),
    )
    return fragments.fillna("", "ethnic_group")


def _linked_people(fragments: DataFrame) -> DataFrame:
    """Return ``(first_seq, person_id, personal_ids)`` for each fragment that is linked to another."""
    matches = checkpoint_as_table(
        continuation_links(fragments).toDF("first_seq", "host")
    )
    candidates = _with_blocking_keys(lookup_join(fragments, matches, "first_seq"))
    is_unmatched = F.col("host").isNull()
    anchor = F.min(F.when(is_unmatched, F.col("first_seq"))).alias("anchor")
    is_one_person = (F.count_if(is_unmatched) > 1) & _is_consistent_history()
    linked_blocks = (
        candidates.groupBy(*_BLOCKING_KEYS)
        .agg(anchor, is_one_person.alias("linked"))
        .filter("linked")
    )
    block_members = candidates.filter(is_unmatched).join(
        broadcast_if_small(checkpoint_as_table(linked_blocks)), _BLOCKING_KEYS
    )
    edges = checkpoint_as_table(
        matches.union(block_members.select("first_seq", "anchor"))
    )
    nodes = edges.select(
        F.explode(F.array(*edges.columns)).alias("first_seq")
    ).distinct()
    return with_group_aggregates(
        with_component(
            fragments.select("first_seq", "personal_id").join(nodes, "first_seq"),
            "first_seq",
            edges,
        ),
        "component",
        F.min("first_seq").alias("person_id"),
        F.count_if("personal_id").alias("personal_ids"),
    ).select("first_seq", "person_id", "personal_ids")


def _with_blocking_keys(fragments: DataFrame) -> DataFrame:
    """Return one row per fragment and block, using its first and last address with and without the postcode."""
    address_variants = [
        F.col(address).withField("postcode", postcode)
        for address in ("first_address", "last_address")
        for postcode in (F.col(f"{address}.postcode"), F.lit(""))
    ]
    has_dose = F.array_contains(
        F.array(*[f"has_{step_no}" for step_no in _STEPS]), True
    )
    exploded = fragments.filter(has_dose).select(
        "*", F.inline(F.array_distinct(F.array(*address_variants)))
    )
    return drop_nulls(exploded, _BLOCKING_KEYS)


def _is_consistent_history() -> Column:
    """Return an aggregate expression that checks whether a block's fragments form one consistent dose history."""
    is_consistent = F.lit(True)
    for step_no in _STEPS:
        num_fragments = F.count_if(f"has_{step_no}")
        day_col = f"day_{step_no}"
        is_consistent &= (num_fragments < 2) | (
            (F.count(day_col) == num_fragments) & (F.min(day_col) == F.max(day_col))
        )
    dose_dates = F.array_compact(
        F.array(*[F.min(f"day_{step_no}") for step_no in _STEPS])
    )
    return is_consistent & (dose_dates == F.sort_array(dose_dates))
