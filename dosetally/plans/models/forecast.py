"""Forecasting each state's doses one week ahead.

The predictors are the state's dose counts for the previous two weeks and the national counts for those weeks
scaled by the state's trailing share, which stabilises the forecast for small states. A single ridge regression
is pooled across states. It is refitted for every week on all earlier weeks with exponentially decaying weights,
and is regularised towards the naive forecast of repeating the previous week.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.text import upper_key
from dosetally.functions.values import parse_date, week_start
from dosetally.operators.aggregates import group_count
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

FIRST_WEEK = date(2022, 1, 3)
WEEKS = 52

_PREDICTORS = ["own_1", "own_2", "national_1", "national_2"]
_NAIVE_COEFFICIENTS = np.array([1.0, 0.0, 0.0, 0.0])
_SHARE_WEEKS = 8
_WEEKLY_DECAY = 0.95
_REGULARIZATION_STRENGTH = 0.01


def weekly_dose_forecast(
    doses: DataFrame,
    regions: DataFrame,
    first_week: date = FIRST_WEEK,
    num_weeks: int = WEEKS,
) -> DataFrame:
    """Return ``(state, week_start, actual, forecast)`` for every state over ``num_weeks`` weeks.

    The forecast period starts at ``first_week``, which must be a Monday.
    """
    if first_week.weekday() != 0:
        raise ValueError("first_week must be a Monday")
    series = checkpoint(
        _with_predictors(_weekly_doses(doses, regions, first_week, num_weeks))
    )
    coefficients = _fit_each_week(series, num_weeks)

    week = F.col("week_no")
    terms = [
        F.col(name) * F.get(F.lit(values.tolist()), week)
        for name, values in zip(_PREDICTORS, coefficients.T)
    ]
    forecasts = series.filter(week >= 0).withColumn(
        "forecast", F.greatest(sum(terms), F.lit(0.0))
    )
    errors = forecasts.agg(
        *[
            F.round(F.sum(F.abs(F.col("actual") - F.col(name))))
            for name in ("forecast", "own_1")
        ]
    )
    log.info(
        "Summed absolute error: %s, against %s for repeating the previous week",
        *errors.first(),
    )
    return forecasts.select(
        "state",
        F.date_add(F.lit(first_week), 7 * week).alias("week_start"),
        "actual",
        "forecast",
    )


def _weekly_doses(
    doses: DataFrame, regions: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Return weekly dose counts as ``(state, week_no, actual)``, with ``week_no`` relative to ``first_week``.

    Every state has a row for each forecast week, and for each earlier week that has doses or falls within two
    weeks after one that does. Other weeks have all-zero predictors and targets, so they would not affect the fit.
    """
    week_no = (
        (F.datediff(week_start(parse_date("vacina_data")), F.lit(first_week)) / 7)
        .cast("int")
        .alias("week_no")
    )
    daily_counts = group_count(doses, ["paciente_uf", "vacina_data"]).filter(
        week_no < num_weeks
    )
    by_week = daily_counts.groupBy(upper_key("paciente_uf").alias("state"), week_no)
    counts = checkpoint(by_week.agg(F.sum("count").alias("actual")))
    active_weeks = {
        week + offset
        for week, in counts.select("week_no").distinct().collect()
        for offset in range(3)
    }
    week_numbers = [
        *sorted(week for week in active_weeks if week < 0),
        *range(num_weeks),
    ]
    state_week_grid = regions.select(
        "state", F.explode(F.lit(np.array(week_numbers, np.int32))).alias("week_no")
    )
    return state_week_grid.join(counts, ["state", "week_no"], "left").fillna(
        0, "actual"
    )


def _with_predictors(series: DataFrame) -> DataFrame:
    def lagged_sum(column: str, max_lag: int, min_lag: int) -> Column:
        window = (
            Window.partitionBy("state")
            .orderBy("week_no")
            .rangeBetween(-max_lag, -min_lag)
        )
        return F.zeroifnull(F.sum(column).over(window)).cast("double")

    share = F.zeroifnull(
        F.try_divide(
            lagged_sum("actual", _SHARE_WEEKS, 1),
            lagged_sum("national", _SHARE_WEEKS, 1),
        )
    )
    state_lags = {f"own_{lag}": lagged_sum("actual", lag, lag) for lag in (1, 2)}
    national_lags = {
        f"national_{lag}": share * lagged_sum("national", lag, lag) for lag in (1, 2)
    }
    with_national_total = series.withColumn(
        "national", F.sum("actual").over(Window.partitionBy("week_no"))
    )
    return with_national_total.withColumns(state_lags | national_lags)


def _fit_each_week(series: DataFrame, num_weeks: int) -> np.ndarray:
    """Return one row of coefficients per forecast week, fitted on the preceding weeks.

    Spark aggregates each week's normal equations, so only one small row per week is collected to the driver.
    Rows with larger expected counts are down-weighted, because the variance of a count grows with its mean.
    """
    weight = 1 / (1 + F.col("national_1"))
    sums = [
        F.sum(weight * F.col(row) * F.col(column))
        for row in _PREDICTORS
        for column in [*_PREDICTORS, "actual"]
    ]
    sums_by_week = dict(series.groupBy("week_no").agg(F.array(*sums)).collect())

    num_predictors = len(_PREDICTORS)
    equations = np.zeros((num_predictors, num_predictors + 1))
    for week_no in sorted(week_no for week_no in sums_by_week if week_no < 0):
        equations += _WEEKLY_DECAY ** (-1 - week_no) * np.reshape(
            sums_by_week[week_no], equations.shape
        )
    coefficients = []
    for week_no in range(num_weeks):
        xtx = equations[:, :num_predictors]
        xty = equations[:, num_predictors]
        penalty = 1 + _REGULARIZATION_STRENGTH * xtx.trace() / num_predictors
        coefficients.append(
            np.linalg.solve(
                xtx + penalty * np.eye(num_predictors),
                xty + penalty * _NAIVE_COEFFICIENTS,
            )
        )
        equations = _WEEKLY_DECAY * equations + np.resize(
            sums_by_week.get(week_no, 0.0), equations.shape
        )
    return np.array(coefficients)
