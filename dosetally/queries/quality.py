"""Profiling, cleaning and repairing the dose records."""

from pyspark.sql import DataFrame, SparkSession

from dosetally.plans.quality import clean_tables, duplicates, history, profiles, repairs
from dosetally.queries import output_folder
from dosetally.sources.tables import load_table, load_tables


def vaccine_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw vaccine label to its normalized value under each of the three rule sets."""
    return profiles.vaccine_label_map(load_table(spark, data_dir, "dose_records"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kind of missing value per export column."""
    return profiles.missing_value_profile(load_table(spark, data_dir, "dose_records"))


def cleaning_losses_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source system before and after cleaning under each rule set."""
    return profiles.cleaning_losses_by_source(
        load_table(spark, data_dir, "dose_records")
    )


def unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state values with no match in the region lookup table."""
    return profiles.unknown_state_codes(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )


def clean_doses_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned state, vaccine and region of each valid dose, partitioned by region."""
    doses, regions = load_tables(spark, data_dir, "dose_records", "state_regions")
    return clean_tables.clean_doses_table(
        doses, regions, output_folder(spark, output_dir)
    )


def typed_doses_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all records with typed columns and validation errors, storing invalid records separately."""
    doses, regions = load_tables(spark, data_dir, "dose_records", "state_regions")
    return clean_tables.typed_doses_table(
        doses, regions, output_folder(spark, output_dir)
    )


def sorted_dose_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valid doses to one sorted register with row numbers."""
    doses = load_table(spark, data_dir, "dose_records")
    return clean_tables.sorted_dose_register(doses, output_folder(spark, output_dir))


def latest_record_per_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each document, deduplicating resent and corrected doses."""
    doses = load_table(spark, data_dir, "dose_records")
    return duplicates.latest_record_per_document(
        doses, output_folder(spark, output_dir)
    )


def dose_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every version of each dose, with its validity period and changes."""
    return history.dose_version_history(
        load_table(spark, data_dir, "dose_records"), output_folder(spark, output_dir)
    )


def same_day_double_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with multiple distinct dose records on the same day."""
    return duplicates.same_day_double_doses(load_table(spark, data_dir, "dose_records"))


def top_vaccines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccines after deduplicating doses to their latest version."""
    return duplicates.top_vaccines_deduplicated(
        load_table(spark, data_dir, "dose_records")
    )


def top_vaccines_repaired_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccines after imputing invalid states from the patient's residence or the facility."""
    doses, regions, municipalities = load_tables(
        spark, data_dir, "dose_records", "state_regions", "municipalities"
    )
    return repairs.top_vaccines_repaired_states(doses, regions, municipalities)


def label_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelled vaccine name to the most common spelling in its group."""
    return repairs.label_spelling_groups(load_table(spark, data_dir, "dose_records"))


def top_vaccines_respelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccines after normalizing misspelled names to their most common spelling."""
    return repairs.top_vaccines_respelled(load_table(spark, data_dir, "dose_records"))
