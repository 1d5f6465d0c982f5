"""Streaming jobs that maintain one row per record or per patient."""

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.plans.patients.visits import dated_doses
from dosetally.plans.quality.duplicates import record_fingerprint
from dosetally.streaming.job import StreamJob


class UniqueRecords(StreamJob):
    """Appends each distinct record to the table once, no matter how late its duplicates arrive.

    The state holds one fingerprint per record, and records are shuffled once. Each Arrow batch is deduplicated
    before the shuffle, so a record that is resent millions of times reaches its task only a few times.
    """

    columns = ("seq", *EXPORT_COLUMNS)
    schema = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    output_mode = "append"
    large_state = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = stream.withColumn("fingerprint", record_fingerprint())
        return records.where(_is_first_in_arrow_batch("fingerprint")).dropDuplicates(
            ["fingerprint"]
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.table.append(batch, batch_no)


class PatientStatus(StreamJob):
    """Tracks each patient's number of distinct dose dates, first and last dose date, and latest vaccine code.

    The state holds each patient's set of dose dates, so it is bounded by the date range even for a placeholder ID.
    """

    columns = ("seq", "paciente_id", "vacina_data", "vacina_codigo")
    schema = "paciente_id string, dose_days long, first_day date, last_day date, last_code string"
    keys = ("paciente_id",)
    large_state = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_dose = F.max(F.struct("day", "seq", "vacina_codigo"))
        return (
            dated_doses(stream)
            .groupBy("paciente_id")
            .agg(
                F.size(F.collect_set("day")).alias("dose_days"),
                F.min("day").alias("first_day"),
                latest_dose["day"].alias("last_day"),
                latest_dose["vacina_codigo"].alias("last_code"),
            )
        )


def _is_first_in_arrow_batch(column: str) -> Column:
    """Flag the first occurrence of each value per Arrow batch. Streaming ``dropDuplicates`` has no map-side step."""

    @F.arrow_udf("boolean")
    def is_first(values: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.array(~values.to_pandas().duplicated())

    return is_first.asNondeterministic()(column)
