"""Streaming jobs that monitor record arrival times and data quality."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.campaign import ON_TIME_DAYS
from dosetally.functions.text import default_if_empty, is_filled, upper_key
from dosetally.functions.values import parse_date, percent, utc_date
from dosetally.operators.filters import drop_empty
from dosetally.operators.joins import broadcast_if_small
from dosetally.operators.layout import materialized
from dosetally.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)


class DailyDoses(StreamJob):
    """Counts on-time and late doses per state and dose date. A late record updates the counts for its dose date."""

    columns = ("received_at", "paciente_uf", "vacina_data")
    schema = "state string, day date, on_time long, late long, doses long, last_received_at timestamp"
    keys = ("state", "day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_days = F.datediff(utc_date("received_at"), "day")
        return (
            drop_empty(stream, ["paciente_uf"])
            .withColumn("day", parse_date("vacina_data"))
            .filter(delay_days >= 0)
            .groupBy(upper_key("paciente_uf").alias("state"), "day")
            .agg(
                F.count_if(delay_days <= ON_TIME_DAYS).alias("on_time"),
                F.count_if(delay_days > ON_TIME_DAYS).alias("late"),
                F.count("*").alias("doses"),
                F.max("received_at").alias("last_received_at"),
            )
        )


class SourceQuality(StreamJob):
    """Counts records dropped from the ranking, per source system, in 24-hour windows sliding every 6 hours."""

    columns = ("received_at", "sistema_origem", "paciente_uf", "vacina_nome")
    schema = "source string, window_start timestamp, records long, dropped long, dropped_pct double"
    keys = ("source", "window_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = is_filled("paciente_uf") & is_filled("vacina_nome")
        sliding_window = F.window("received_at", "24 hours", "6 hours")
        return (
            stream.groupBy(
                default_if_empty("sistema_origem", "").alias("source"), sliding_window
            )
            .agg(F.count("*").alias("records"), F.count_if(~is_valid).alias("dropped"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "dropped_pct": percent("dropped", "records"),
                }
            )
        )


class UploadSessions(StreamJob):
    """Sessionizes each municipality's records with a 30-minute inactivity gap.

    Each batch is pre-aggregated into 30-minute tumbling windows, whose records always share a session, so even the
    busiest municipality has at most 48 rows a day. These spans are merged with the stored sessions within the
    gap. A late record can therefore extend a session or merge two, whose old rows are deleted. The table is
    clustered by day, so a batch reads only the days it affects.
    """

    columns = ("received_at", "local_municipio_codigo")
    schema = "municipality_code string, first_at timestamp, last_at timestamp, records long, first_day date, last_day date"
    keys = ("municipality_code", "first_at")
    cluster_by = ("first_day", "municipality_code")
    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_records = drop_empty(stream, ["local_municipio_codigo"])
        return valid_records.select(
            F.col("local_municipio_codigo").alias("municipality_code"), "received_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(_half_hour_spans(batch)) as spans:
            stored_sessions = self.table.read(
                before=batch_id, where=_overlaps_any(_affected_periods(spans))
            )
            candidates = _sessions_within_gap(stored_sessions, spans).withColumn(
                "stored", F.lit(True)
            )
            merged = _merge_spans(
                candidates.union(spans.withColumn("stored", F.lit(False)))
            ).filter("opens OR stored")
            changes = merged.withColumns(
                {"first_day": utc_date("first_at"), "last_day": utc_date("last_at")}
            )
            self.table.upsert(changes, batch_id, delete_if=~F.col("opens"))

    def result(self) -> DataFrame:
        return self.table.read().drop("first_day", "last_day")


def _affected_periods(spans: DataFrame) -> list[tuple[date, date]]:
    """Return inclusive ranges of consecutive days within the gap of any span. Only distinct dates are collected."""
    bounds = F.array(
        utc_date(F.col("first_at") - SESSION_GAP),
        utc_date(F.col("last_at") + SESSION_GAP),
    )
    days = sorted(day for day, in spans.select(F.explode(bounds)).distinct().collect())
    runs = (
        [day for _, day in run]
        for _, run in groupby(
            enumerate(days), lambda item: item[1].toordinal() - item[0]
        )
    )
    return [(run[0], run[-1]) for run in runs]


def _overlaps_any(periods: list[tuple[date, date]]) -> Column:
    if len(periods) > 1:
        return _overlaps_any(periods[::2]) | _overlaps_any(periods[1::2])
    return (
        (F.col("last_day") >= periods[0][0]) & (F.col("first_day") <= periods[0][1])
        if periods
        else F.lit(False)
    )


def _half_hour_spans(records: DataFrame) -> DataFrame:
    windowed = records.groupBy(
        "municipality_code", F.window("received_at", f"{SESSION_GAP.seconds} seconds")
    )
    return windowed.agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("records"),
    ).drop("window")


def _sessions_within_gap(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the sessions within the session gap of the time range covered by their municipality's ``spans``."""
    bounds = spans.groupBy("municipality_code").agg(
        (F.min("first_at") - SESSION_GAP).alias("earliest"),
        (F.max("last_at") + SESSION_GAP).alias("latest"),
    )
    return (
        sessions.join(broadcast_if_small(bounds), "municipality_code")
        .filter(
            (F.col("last_at") >= F.col("earliest"))
            & (F.col("first_at") <= F.col("latest"))
        )
        .select(spans.columns)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Flag each session's first span with ``opens``, and set the session's end time and record count on every span."""
    ordered_window = Window.partitionBy("municipality_code").orderBy(
        "first_at", F.desc("stored")
    )
    previous_end = F.max("last_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_session = Window.partitionBy("municipality_code", "session_no")
    return (
        spans.withColumn(
            "opens",
            previous_end.isNull() | (F.col("first_at") > previous_end + SESSION_GAP),
        )
        .withColumn("session_no", F.count_if("opens").over(ordered_window))
        .withColumns(
            {
                "last_at": F.max("last_at").over(by_session),
                "records": F.sum("records").over(by_session),
            }
        )
    )
