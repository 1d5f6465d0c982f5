"""Aggregate dose records into visits: one row per patient and day.

A placeholder patient id can account for a large share of all records, causing skew. Aggregating to visits
first leaves at most one row per id and day, which bounds downstream per-patient windows and collected lists.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from dosetally.functions import ColumnOrName, as_column
from dosetally.functions.values import parse_date
from dosetally.operators.filters import drop_empty, drop_nulls


def dated_doses(doses: DataFrame) -> DataFrame:
    """Return records with a patient id and a valid dose date, adding the parsed date as ``day``."""
    return drop_nulls(
        drop_empty(doses, ["paciente_id"]).withColumn("day", parse_date("vacina_data")),
        ["day"],
    )


def visits(doses: DataFrame, **values: ColumnOrName) -> DataFrame:
    """Return ``(paciente_id, day, *values)``, taking the values from the day's record with the largest ``seq``."""
    latest_values = [
        F.max_by(as_column(value), "seq").alias(name) for name, value in values.items()
    ]
    return dated_doses(doses).groupBy("paciente_id", "day").agg(*latest_values)


def visit_order() -> WindowSpec:
    """Return a window partitioned by patient and ordered by visit date, earliest first."""
    return Window.partitionBy("paciente_id").orderBy("day")
