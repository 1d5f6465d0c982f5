"""Labels and colours for chart data."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName, as_column

# Chart colours for regions and for the engines in the run log, plus a fallback colour.
REGION_COLORS = {
    "Sudeste": "#0891B2",
    "Nordeste": "#10B981",
    "Sul": "#8B5CF6",
    "Norte": "#F59E0B",
    "Centro-Oeste": "#EC4899",
}
ENGINE_COLORS = {"Spark": "#0891B2", "Pandas": "#10B981", "Python puro": "#F59E0B"}
OTHER_COLOR = "#94A3B8"


def lookup_or_default(
    col: ColumnOrName, mapping: Mapping[str, str], default: str
) -> Column:
    """Look up a category in a small static mapping, returning ``default`` for unknown and null keys."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(
        F.try_element_at(lookup_map.cast("map<string,string>"), as_column(col)),
        F.lit(default),
    )


def concat_label(*cols: ColumnOrName, sep: str = " — ") -> Column:
    """Concatenate values into one label. Nulls propagate to the result instead of being skipped."""
    parts = [part for col in cols for part in (F.lit(sep), as_column(col))]
    return F.concat(*parts[1:])


def format_measure(col: ColumnOrName, digits: int, suffix: str) -> Column:
    """Format a number with a unit suffix, rounded half up to ``digits`` decimal places, e.g. ``12.0s``."""
    number = as_column(col).cast("double")
    return F.when(
        number.isNotNull(), F.format_string(f"%.{digits}f%s", number, F.lit(suffix))
    )


def format_share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format the count ``part`` as a percentage of ``total``, e.g. ``6.3%``.

    Uses decimal arithmetic so that exact ties round correctly.
    """
    percentage = F.try_divide(as_column(part).cast("decimal(19,0)") * 100, total)
    return format_measure(F.round(percentage, 1), 1, "%")
