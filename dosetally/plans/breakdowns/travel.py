"""Origin-destination flows between where patients live and where they are vaccinated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.text import upper_key
from dosetally.operators.aggregates import group_count, share_of_group
from dosetally.operators.components import with_component
from dosetally.operators.joins import broadcast_if_small, with_group_aggregates
from dosetally.operators.ranking import dedupe_by_key
from dosetally.workspace import checkpoint


def cross_state_flows(doses: DataFrame, regions: DataFrame) -> DataFrame:
    """Count doses by home and facility state, with each pair's share of the home state's doses and net flow."""
    home = F.col("home_state")
    facility = F.col("facility_state")
    region_lookup = broadcast_if_small(regions.select("state", "region"))
    keys = [
        upper_key("paciente_uf").alias("home_state"),
        upper_key("local_uf").alias("facility_state"),
    ]
    flows = (
        group_count(doses, keys, "doses")
        .join(region_lookup.toDF("home_state", "home_region"), "home_state")
        .join(region_lookup.toDF("facility_state", "facility_region"), "facility_state")
    )
    gross_flow = F.sum("doses").over(
        Window.partitionBy(F.least(home, facility), F.greatest(home, facility))
    )
    return share_of_group(flows, ["home_state"], "doses", "home_pct").select(
        home,
        facility,
        "doses",
        "home_pct",
        F.when(home == facility, 0)
        .otherwise(2 * F.col("doses") - gross_flow)
        .alias("net_doses"),
        (F.col("home_region") == F.col("facility_region")).alias("same_region"),
    )


def catchment_areas(doses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Group municipalities into catchment areas by linking each to its residents' most frequent destination.

    Each area is a connected component, identified by its smallest municipality code.
    """
    valid_codes = broadcast_if_small(municipalities.select("municipality_code"))
    trips = (
        group_count(doses, ["paciente_municipio_codigo", "local_municipio_codigo"])
        .toDF("municipality_code", "destination", "trips")
        .filter(F.col("municipality_code") != F.col("destination"))
        .join(valid_codes, "municipality_code", "left_semi")
        .join(valid_codes.toDF("destination"), "destination", "left_semi")
    )
    edges = checkpoint(
        dedupe_by_key(
            trips, ["municipality_code"], [F.desc("trips"), "destination"]
        ).drop("trips")
    )
    return with_group_aggregates(
        with_component(
            municipalities.join(edges, "municipality_code", "left"),
            "municipality_code",
            edges,
        ),
        "component",
        F.min("municipality_code").alias("area"),
        F.count("*").alias("area_size"),
        F.sum(F.zeroifnull("population")).alias("area_population"),
    ).select("municipality_code", "destination", "area", "area_size", "area_population")
