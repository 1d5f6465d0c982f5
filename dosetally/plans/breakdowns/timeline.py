"""Dose time series. Windows run over pre-aggregated rows, so their size is bounded by the number of days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosetally.campaign import ON_TIME_DAYS
from dosetally.functions.text import upper_key
from dosetally.functions.values import parse_date, sum_if, utc_date
from dosetally.operators.aggregates import group_count, share_of_group
from dosetally.operators.columns import project_columns
from dosetally.operators.filters import drop_empty, drop_nulls
from dosetally.operators.quantiles import with_cumulative_weights, histogram_percentile
from dosetally.plans.ranking.leaders import leading_vaccines
from dosetally.plans.ranking.rules import dose_counts


def daily_doses_by_state(doses: DataFrame) -> DataFrame:
    """Return daily dose counts per state, with a trailing average over seven calendar days and a running total."""
    dose_dates = project_columns(
        drop_empty(doses, ["paciente_uf"]),
        state=upper_key("paciente_uf"),
        day=parse_date("vacina_data"),
    )
    window = Window.partitionBy("state").orderBy(F.unix_date("day"))
    return group_count(
        drop_nulls(dose_dates, ["day"]), ["state", "day"], "doses"
    ).withColumns(
        {
            "avg_7d": F.sum("doses").over(window.rangeBetween(-6, 0)) / 7,
            "cumulative": F.sum("doses").over(window),
        }
    )


def monthly_state_leaders(doses: DataFrame) -> DataFrame:
    """Return each state's top vaccine per month, and whether it ``changed`` since the last month with doses."""
    counts = drop_nulls(
        dose_counts(doses, month=F.trunc(parse_date("vacina_data"), "month")), ["month"]
    )
    leaders = leading_vaccines(
        share_of_group(counts, ["state", "month"], "count"), "state", "month"
    )
    previous_vaccine = F.lag("vaccine").over(
        Window.partitionBy("state").orderBy("month")
    )
    return leaders.select(
        "state",
        "month",
        "vaccine",
        "count",
        "share_pct",
        previous_vaccine.alias("previous_vaccine"),
        (previous_vaccine.isNotNull() & (previous_vaccine != F.col("vaccine"))).alias(
            "changed"
        ),
    )


def reporting_delay_by_municipality(doses: DataFrame) -> DataFrame:
    """Summarise the reporting delay in days by facility municipality, with exact percentiles.

    Records received before their dose date count as ``future_records`` and are excluded from all other metrics.
    """
    delays = project_columns(
        drop_empty(doses, ["local_municipio_codigo"]),
        municipality_code="local_municipio_codigo",
        delay=F.datediff(utc_date("received_at"), parse_date("vacina_data")),
    )
    delay = F.col("delay")
    valid_delay = F.when(delay >= 0, delay).alias("delay")
    histogram = group_count(
        delays.filter(delay.isNotNull()), ["municipality_code", valid_delay]
    )
    conditions = {
        "records": delay.isNotNull(),
        "future_records": delay.isNull(),
        "late_records": delay > ON_TIME_DAYS,
    }
    return (
        with_cumulative_weights(histogram, ["municipality_code"], "delay")
        .groupBy("municipality_code")
        .agg(
            *[
                sum_if(condition, "count").alias(name)
                for name, condition in conditions.items()
            ],
            histogram_percentile("delay", 50).alias("median_days"),
            histogram_percentile("delay", 90).alias("p90_days"),
            F.max(delay).alias("max_days"),
        )
    )
