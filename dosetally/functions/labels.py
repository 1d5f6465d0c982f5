"""Three ways to extract the name from a label of the form ``[COVID-19 ]name[ - suffix]``.

=============================  ===================  ===========================  =======================
label                          extract_label_regex  extract_label_regex_trimmed  extract_label_delimited
=============================  ===================  ===========================  =======================
``COVID-19 ALFA - LOTE A``     ``"ALFA "``          ``"ALFA"``                   ``"ALFA"``
``COVID-19 OMEGA-2 - LOTE A``  ``"OMEGA"``          ``"OMEGA"``                  ``"OMEGA-2"``
``covid-19 DELTA``             ``"covid"``          ``"covid"``                  ``"DELTA"``
``-SEM NOME``                  ``""``               null                         ``"-SEM NOME"``
=============================  ===================  ===========================  =======================
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName
from dosetally.functions.text import (
    WHITE_SPACE,
    empty_to_null,
    strip_quotes,
    trim_white_space,
)

# The disease name that prefixes most labels, and the separator between a name and its suffix.
LABEL_PREFIX = "COVID-19"
SUFFIX_SEPARATOR = " - "


def extract_label_regex(col: ColumnOrName, prefix: str = LABEL_PREFIX) -> Column:
    """Extract the text between the optional, case-sensitive prefix and the first hyphen.

    Preserves any space before the hyphen. Returns ``""`` if there is no match.
    """
    return F.regexp_extract(col, _name_pattern(prefix, r"\s"), 1)


def extract_label_regex_trimmed(
    col: ColumnOrName, prefix: str = LABEL_PREFIX
) -> Column:
    """Like :func:`extract_label_regex`, but match and trim Unicode whitespace. Return null if there is no match."""
    name = F.regexp_extract(col, _name_pattern(prefix, f"[{WHITE_SPACE}]"), 1)
    return trim_white_space(empty_to_null(name))


def extract_label_delimited(
    col: ColumnOrName, prefix: str = f"{LABEL_PREFIX} ", sep: str = SUFFIX_SEPARATOR
) -> Column:
    """Extract the unquoted, trimmed text between the case-insensitive prefix and the first ``sep``.

    Hyphens inside a name are preserved because the default ``sep`` has spaces around its hyphen.
    """
    label = strip_quotes(col)
    has_prefix = F.upper(F.left(label, F.lit(len(prefix)))) == prefix.upper()
    name_start = F.when(has_prefix, len(prefix) + 1).otherwise(1)
    return trim_white_space(F.substring_index(F.substr(label, name_start), sep, 1))


def _name_pattern(prefix: str, whitespace_pattern: str) -> str:
    return f"^(?:{re.escape(prefix)}{whitespace_pattern}+)?([^-]+)"
