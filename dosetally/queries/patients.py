"""Longitudinal analysis of patient vaccination histories."""

from pyspark.sql import DataFrame, SparkSession

from dosetally.plans.patients import histories, hubs, linkage
from dosetally.sources.tables import load_table, load_tables


def municipal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vaccinated residents per 100 inhabitants in each municipality."""
    return histories.municipal_coverage(
        *load_tables(spark, data_dir, "dose_records", "municipalities")
    )


def dose_intervals_and_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product transitions and intervals between consecutive doses."""
    return histories.dose_intervals_and_switches(
        load_table(spark, data_dir, "dose_records")
    )


def top_vaccine_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common full vaccination sequences in each region."""
    return histories.top_vaccine_sequences(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def cohort_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient return rates by cohort (state and month of first dose)."""
    return histories.cohort_return_rates(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def facility_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each facility's centrality in the graph of patient moves between facilities."""
    return hubs.facility_hub_scores(load_table(spark, data_dir, "dose_records"))


def patient_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each record to a person, resolving alternate ids and shared placeholder ids."""
    return linkage.patient_record_linkage(load_table(spark, data_dir, "dose_records"))


def dose_schedule_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return visits with repeated, skipped, out-of-order or early doses, per state."""
    return histories.dose_schedule_faults(load_table(spark, data_dir, "dose_records"))
