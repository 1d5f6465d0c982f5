"""Load the campaign's Parquet tables from a shared data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables in the order given."""
    return [load_table(spark, data_dir, name) for name in names]
