"""Predicates and cleaning functions for free-text fields in exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName, as_column

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_filled(col: ColumnOrName) -> Column:
    """Check that the value is neither null nor empty. Never returns null."""
    value = as_column(col)
    return value.isNotNull() & (value != "")


def empty_to_null(col: ColumnOrName) -> Column:
    """Convert empty strings to null, as the CSV reader does."""
    return F.nullif(col, F.lit(""))


def default_if_empty(col: ColumnOrName, default: str) -> Column:
    """Replace null or empty values with ``default``."""
    return F.when(is_filled(col), as_column(col)).otherwise(default)


def upper_key(col: ColumnOrName) -> Column:
    """Build a case-insensitive grouping key, without trimming or validation."""
    return F.upper(col)


def strip_quotes(col: ColumnOrName) -> Column:
    """Remove all leading and trailing double quotes."""
    return F.btrim(col, F.lit('"'))


def strip_padding(col: ColumnOrName) -> Column:
    """Remove all leading and trailing spaces and double quotes."""
    return F.btrim(col, F.lit(' "'))


def trim_white_space(col: ColumnOrName) -> Column:
    """Trim tabs, non-breaking spaces and all other whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(col, F.lit(WHITE_SPACE))
