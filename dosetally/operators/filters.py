"""Missing-value handling for nulls, empty strings and placeholder tokens."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName
from dosetally.functions.text import MISSING_MARKERS, is_filled, strip_quotes


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``cols`` is null."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, cols), F.lit(True)))


def drop_empty(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Drop rows in which any of ``cols`` is null or empty."""
    return df.filter(reduce(operator.and_, map(is_filled, cols), F.lit(True)))


def drop_blanks(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Drop rows in which any of ``cols`` is null, empty or only double quotes. Whitespace-only values are kept."""
    return drop_empty(df, [strip_quotes(col) for col in cols])


def nullify_tokens(
    df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("", *MISSING_MARKERS)
) -> DataFrame:
    """Replace values in ``cols`` that exactly match one of ``tokens`` with null."""
    return df.withColumns(
        {name: F.when(~F.col(name).isin(*tokens), F.col(name)) for name in cols}
    )
