"""Date, numeric and categorical expressions. Parsing is strict: invalid input returns null and never raises."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.campaign import DOSE_STEPS, UNKNOWN_LABEL
from dosetally.functions import ColumnOrName, as_column
from dosetally.functions.text import trim_white_space

MAX_AGE = 120

# Age bands and their inclusive upper bounds.
AGE_BANDS = {"0-11": 11, "12-17": 17, "18-39": 39, "40-59": 59, "60+": MAX_AGE}

_SECONDS_PER_DAY = 86_400


def parse_date(col: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. A cast alone would accept ``2021-7-5``."""
    text = as_column(col)
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_age(col: ColumnOrName) -> Column:
    """Parse an age that consists only of one to three digits and is at most :data:`MAX_AGE`."""
    text = as_column(col)
    age = text.try_cast("int")
    return F.when(text.rlike(r"^\d{1,3}\z") & (age <= MAX_AGE), age)


def age_band(col: ColumnOrName) -> Column:
    """Map an age string to its age band, or ``unknown``."""
    age = parse_age(col)
    return first_match(
        {band: age <= max_age for band, max_age in AGE_BANDS.items()}
        | {UNKNOWN_LABEL: F.lit(True)}
    )


def dose_step(col: ColumnOrName) -> Column:
    """Return a dose's one-based position in the vaccination schedule, or null for an unknown dose name."""
    steps = F.map_from_arrays(F.lit(list(DOSE_STEPS)), F.lit(list(DOSE_STEPS.values())))
    return F.try_element_at(steps, trim_white_space(col))


def utc_date(col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(col, "week")


def is_finite(col: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    number = as_column(col)
    return number.isNotNull() & (F.abs(number) < float("inf"))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(part) * 100.0, total)


def sum_if(condition: Column, col: ColumnOrName) -> Column:
    """Sum ``col`` over the rows that match ``condition``; other rows contribute 0."""
    return F.sum(F.when(condition, as_column(col)).otherwise(0))


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none matches."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
