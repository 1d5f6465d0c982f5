"""Column resolution by keyword, for inputs whose exact column names are not known in advance."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName, as_column

log = logging.getLogger(__name__)


class UnknownColumnError(ValueError):
    """Raised when a requested column is missing from the input."""


def column_position(names: Sequence[str], *keywords: str, strict: bool = False) -> int:
    """Return the zero-based index of the first column whose lowercased name contains every keyword.

    If none matches, log a warning and fall back to the first column, or raise if ``strict`` is set.
    """
    if not names:
        raise ValueError("The input has no columns.")
    matches = [
        index
        for index, name in enumerate(names)
        if all(keyword in name.lower() for keyword in keywords)
    ]
    if not matches:
        message = f"No column name contains {' and '.join(keywords)}"
        if strict:
            raise UnknownColumnError(f"{message}: {list(names)}")
        log.warning("%s; falling back to the first column, %r", message, names[0])
    return min(matches, default=0)


def named_position(names: Sequence[str], column_name: str) -> int:
    """Return the zero-based index of the first case-insensitive match for ``column_name``, or raise if missing."""
    lowercase_names = [name.lower() for name in names]
    if column_name.lower() not in lowercase_names:
        raise UnknownColumnError(f"No column is named {column_name!r}: {list(names)}")
    return lowercase_names.index(column_name.lower())


def resolve_column(df: DataFrame, *keywords: str, strict: bool = False) -> Column:
    """Return the column selected by :func:`column_position`. Its name may contain dots and backticks."""
    return literal_column(
        df.columns[column_position(df.columns, *keywords, strict=strict)]
    )


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it is not parsed as a nested field path."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_columns(df: DataFrame, /, **named_exprs: ColumnOrName) -> DataFrame:
    """Select the given columns or expressions, aliased to their keyword names."""
    return df.select(
        *[as_column(expr).alias(name) for name, expr in named_exprs.items()]
    )
