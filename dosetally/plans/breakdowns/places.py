"""Dose counts by municipality, facility and lot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.campaign import UNKNOWN_CODE
from dosetally.functions.text import (
    empty_to_null,
    default_if_empty,
    is_filled,
    upper_key,
)
from dosetally.functions.values import parse_date
from dosetally.operators.aggregates import group_count
from dosetally.operators.filters import drop_empty
from dosetally.operators.joins import lookup_join
from dosetally.operators.numbering import number_rows
from dosetally.operators.ranking import (
    TOP_N,
    group_max_rows,
    top_n_exact,
    top_n_with_ties,
)
from dosetally.plans.ranking.rules import vaccine_counts

TOP_N_FACILITIES = 20


def top_vaccines_by_municipality(
    doses: DataFrame, municipalities: DataFrame, regions: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` vaccines, including ties, per municipality of residence.

    Unmatched municipality codes are kept with a null name.
    """
    counts = vaccine_counts(doses, municipality_code="paciente_municipio_codigo")
    ranking = top_n_with_ties(counts, ["municipality_code"], "count", n)
    return lookup_join(
        lookup_join(ranking, municipalities, "municipality_code"), regions, "state"
    ).select(
        "municipality_code",
        "municipality_name",
        "state",
        "region",
        "vaccine",
        "count",
        "rank",
    )


def facility_tied_leaders(doses: DataFrame) -> DataFrame:
    """Return each facility's most used vaccines, including ties; ``chosen`` flags the first by name."""
    facility_window = Window.partitionBy("facility")
    counts = vaccine_counts(doses, facility="local_codigo").withColumn(
        "facility_doses", F.sum("count").over(facility_window)
    )
    return group_max_rows(counts, ["facility"], "count").select(
        "facility",
        "vaccine",
        "count",
        F.count("*").over(facility_window).cast("int").alias("tied"),
        "facility_doses",
        (F.col("vaccine") == F.min("vaccine").over(facility_window)).alias("chosen"),
    )


def busiest_facilities(doses: DataFrame, n: int = TOP_N_FACILITIES) -> DataFrame:
    """Return each state's top ``n`` facilities by dose count, with their most frequent name and national rank."""
    keys = [
        upper_key("local_uf").alias("state"),
        F.col("local_codigo").alias("facility"),
        "local_nome",
    ]
    name_counts = group_count(drop_empty(doses, ["local_uf", "local_codigo"]), keys)
    most_frequent_name = F.min_by(
        "local_nome",
        F.when(is_filled("local_nome"), F.struct(-F.col("count"), "local_nome")),
    )
    facilities = name_counts.groupBy("state", "facility").agg(
        most_frequent_name.alias("facility_name"), F.sum("count").alias("doses")
    )

    numbered = number_rows(
        facilities, ["-doses", "state", "facility"], "national_position"
    )
    national_ranks = numbered.groupBy("doses").agg(
        F.min("national_position").alias("national_rank")
    )
    return (
        top_n_exact(numbered, ["state"], "doses", "facility", n)
        .join(national_ranks, "doses")
        .select(
            "state", "position", "facility", "facility_name", "doses", "national_rank"
        )
    )


def vaccine_lot_trace(doses: DataFrame) -> DataFrame:
    """Summarise each lot for recall tracing: dose, patient and facility counts, states and date range.

    The distinct counts are aggregated separately from the list of states. Using ``collect_set`` in the same
    aggregation would make Spark sort every record three times over instead of using hash aggregation.
    """
    lot_keys = {
        "vaccine_code": default_if_empty("vacina_codigo", UNKNOWN_CODE),
        "lot": F.trim(upper_key("vacina_lote")),
    }
    records = drop_empty(
        doses.withColumns(lot_keys | {"day": parse_date("vacina_data")}), ["lot"]
    )
    distinct_counts = records.groupBy(*lot_keys).agg(
        F.count_distinct(empty_to_null("paciente_id")).alias("patients"),
        F.count_distinct(empty_to_null("local_codigo")).alias("facilities"),
    )
    by_state = records.groupBy(*lot_keys, "local_uf").agg(
        F.count("*").alias("doses"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    by_lot = by_state.groupBy(*lot_keys).agg(
        F.sum("doses").alias("doses"),
        F.sort_array(F.collect_set(upper_key(empty_to_null("local_uf")))).alias(
            "states"
        ),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return by_lot.join(distinct_counts, list(lot_keys)).select(
        *lot_keys, "doses", "patients", "facilities", "states", "first_day", "last_day"
    )
