"""Dose counts by state, location and time."""

from pyspark.sql import DataFrame, SparkSession

from dosetally.plans.breakdowns import places, states, timeline, travel
from dosetally.sources.tables import load_table, load_tables


def state_vaccine_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dose count, rank and shares for each state and vaccine."""
    return states.state_vaccine_ranks(load_table(spark, data_dir, "dose_records"))


def state_vaccine_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state with a nested list of its vaccines, by descending dose count."""
    return states.state_vaccine_lists(load_table(spark, data_dir, "dose_records"))


def top_vaccines_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most administered vaccines per state and age band."""
    return states.top_vaccines_by_age_band(load_table(spark, data_dir, "dose_records"))


def dose_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first, second, single and booster doses per state and vaccine."""
    return states.dose_type_matrix(load_table(spark, data_dir, "dose_records"))


def home_versus_facility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's top vaccine by patient residence and by facility location."""
    return states.home_versus_facility_leaders(
        load_table(spark, data_dir, "dose_records")
    )


def region_dose_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dose counts by region, state and vaccine, including a grand total."""
    return states.region_dose_rollup(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def top_vaccines_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most administered vaccines per municipality of residence."""
    doses, municipalities, regions = load_tables(
        spark, data_dir, "dose_records", "municipalities", "state_regions"
    )
    return places.top_vaccines_by_municipality(doses, municipalities, regions)


def facility_tied_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's most administered vaccine, including ties."""
    return places.facility_tied_leaders(load_table(spark, data_dir, "dose_records"))


def busiest_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 facilities by dose count in each state."""
    return places.busiest_facilities(load_table(spark, data_dir, "dose_records"))


def vaccine_lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patients, facilities, states and days of use for each vaccine lot."""
    return places.vaccine_lot_trace(load_table(spark, data_dir, "dose_records"))


def cross_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses by home state and facility state."""
    return travel.cross_state_flows(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def catchment_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive catchment areas from where residents travel for their doses."""
    return travel.catchment_areas(
        *load_tables(spark, data_dir, "dose_records", "municipalities")
    )


def daily_doses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily doses per state, with a seven-day moving average and a running total."""
    return timeline.daily_doses_by_state(load_table(spark, data_dir, "dose_records"))


def monthly_state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top vaccine per state and month."""
    return timeline.monthly_state_leaders(load_table(spark, data_dir, "dose_records"))


def reporting_delay_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dose reporting delays by facility municipality."""
    return timeline.reporting_delay_by_municipality(
        load_table(spark, data_dir, "dose_records")
    )
