"""Models fitted to the dose records."""

from pyspark.sql import DataFrame, SparkSession

from dosetally.plans.models import forecast, missing_vaccine, mix_clusters, no_return
from dosetally.queries import output_folder
from dosetally.sources.tables import load_table, load_tables


def missing_vaccine_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vaccine for unlabelled records and for a 20% holdout of labelled records."""
    return missing_vaccine.missing_vaccine_model(
        load_table(spark, data_dir, "dose_records")
    )


def no_return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's risk of not returning for another dose."""
    return no_return.no_return_risk_model(load_table(spark, data_dir, "dose_records"))


def municipality_mix_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group municipalities into four clusters by the mix of vaccines their residents received."""
    doses = load_table(spark, data_dir, "dose_records")
    return mix_clusters.municipality_mix_clusters(
        doses, output_folder(spark, output_dir)
    )


def weekly_dose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's dose count one week ahead, for every week of 2022."""
    return forecast.weekly_dose_forecast(
        *load_tables(spark, data_dir, "dose_records", "state_regions")
    )
