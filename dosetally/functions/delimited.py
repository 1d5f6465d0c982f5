"""Expressions for parsing ``;``-delimited records stored in a string column.

Spark's ``from_csv`` needs a fixed number of columns and does not report truncated records. These expressions
are for jobs that need to inspect record structure, such as variable field counts and unclosed quotes.

A double quote opens a quoted field only at the start of the field. The field extends to its closing quote or
to the end of the string, and ``""`` inside it is an escaped quote. Text after a closing quote is preserved.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName, as_column

SEPARATOR = ";"
BYTE_ORDER_MARK = "\ufeff"

# No pattern backtracks into a consumed field, so matching takes linear time and constant stack space on any input.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^;]*+'
_FIELD_AND_SEPARATOR = rf'(?>"[^"]*";|{_FIELD};)'


def strip_byte_order_mark(col: ColumnOrName) -> Column:
    """Remove the leading byte-order mark (BOM) from a file's first line."""
    return F.regexp_replace(col, f"^{BYTE_ORDER_MARK}", "")


def split_fields(col: ColumnOrName) -> Column:
    """Split a record into unquoted field values. An empty string yields one empty field."""
    record = as_column(col)
    inner = F.substr(record, F.lit(2), F.length(record) - 2)
    return (
        F.when(~record.contains('"'), F.split(record, ";"))
        .when(record.rlike(r'^(?>"[^"]*";)*+"[^"]*+"\z'), F.split(inner, '";"'))
        .otherwise(F.transform(_raw_fields(record), _unquote))
    )


def select_fields(col: ColumnOrName, positions: Sequence[int]) -> Column:
    """Project a record to the fields at ``positions`` (zero-based, ascending) in a single pass.

    All output fields are empty if the record is too short to include the last position.
    """
    skip_counts = [
        position - previous - 1 for previous, position in pairwise([-1, *positions])
    ]
    pattern = ";".join(
        f"{_FIELD_AND_SEPARATOR}{{{count}}}+({_FIELD})" for count in skip_counts
    )
    return F.regexp_replace(
        col,
        f"(?s)^(?:{pattern})?+.*+",
        ";".join(f"${n + 1}" for n in range(len(positions))),
    )


def field_count(col: ColumnOrName) -> Column:
    """Count the fields in a record."""
    return F.size(_raw_fields(as_column(col)))


def is_well_formed_record(col: ColumnOrName, count: ColumnOrName) -> Column:
    """Check that a record has exactly ``count`` fields and no unclosed quote, in one pass without copying."""
    last_field = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^;]*+\z'
    pattern = F.concat(
        F.lit(f"^{_FIELD_AND_SEPARATOR}{{"),
        as_column(count) - 1,
        F.lit(f"}}+{last_field}"),
    )
    return F.regexp_instr(col, pattern) > 0


def ends_inside_quotes(col: ColumnOrName) -> Column:
    """Check whether the string ends inside an unclosed quoted field."""
    return as_column(col).rlike(rf'^{_FIELD_AND_SEPARATOR}*+"{_QUOTED_TEXT}\z')


def has_quoted_ends(col: ColumnOrName) -> Column:
    """Check whether a line starts and ends with a quoted value, based on its first and last two characters.

    Such a line always ends outside quotes, regardless of the preceding lines.
    """
    line = as_column(col)
    starts_quoted = (
        line.startswith('"') & ~line.startswith('""') & ~line.startswith('";')
    )
    ends_quoted = line.endswith('"') & ~line.endswith('""') & ~line.endswith(';"')
    return starts_quoted & ends_quoted & (line != '"')


def is_blank_line(col: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(col) == ""


def has_text(col: ColumnOrName) -> Column:
    """Check whether a line contains more than spaces and control characters. Spark's CSV reader skips other lines."""
    return as_column(col).rlike(r"[^\x00-\x20]")


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    pattern = f'(?s)^"({_QUOTED_TEXT})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
