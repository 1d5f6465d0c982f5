"""Rank vaccines per state under three rule sets for handling dirty data.

====================  =====================  =======================  ========================
..                    ``default``            ``trimmed``              ``first_seen``
====================  =====================  =======================  ========================
Record format         single-line            multiline                multiline
Missing values        null or empty          also markers (``NA``)    also quote-only values
Name delimiter        first hyphen           first hyphen             first ``" - "``
Name trimmed          no                     yes                      yes
Ties at the cutoff    all kept               by ascending name        by input order
====================  =====================  =======================  ========================

All three aggregate the raw (state, label) pairs before cleaning them. The full scan therefore only
counts, and the string functions run once per distinct pair instead of once per dose.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.functions import ColumnOrName, as_column
from dosetally.functions.labels import (
    extract_label_delimited,
    extract_label_regex,
    extract_label_regex_trimmed,
)
from dosetally.functions.text import strip_quotes, upper_key
from dosetally.operators.aggregates import group_count, group_sum
from dosetally.operators.columns import project_columns
from dosetally.operators.filters import (
    drop_blanks,
    drop_empty,
    drop_nulls,
    nullify_tokens,
)
from dosetally.operators.ranking import (
    TOP_N,
    sort_rows,
    top_n_exact,
    top_n_first_seen,
    top_n_with_ties,
)

PAIR = ["state", "vaccine"]


@dataclass(frozen=True)
class RuleSet:
    """A strategy for reading records, cleaning ``state`` and ``vaccine``, and ranking their counts."""

    name: str
    multiline: bool
    clean: Callable[[DataFrame], DataFrame]
    rank: Callable[[DataFrame, int], DataFrame]


def _clean_default(pairs: DataFrame) -> DataFrame:
    return drop_empty(pairs, PAIR).withColumns(
        {"state": upper_key("state"), "vaccine": extract_label_regex("vaccine")}
    )


def _clean_trimmed(pairs: DataFrame) -> DataFrame:
    cleaned_cols = {
        "state": upper_key("state"),
        "vaccine": extract_label_regex_trimmed("vaccine"),
    }
    return drop_nulls(nullify_tokens(pairs, PAIR).withColumns(cleaned_cols), PAIR)


def _clean_first_seen(pairs: DataFrame) -> DataFrame:
    cleaned_cols = {
        "state": upper_key(strip_quotes("state")),
        "vaccine": extract_label_delimited("vaccine"),
    }
    return drop_blanks(pairs, PAIR).withColumns(cleaned_cols)


def _rank_with_ties(pairs: DataFrame, n: int) -> DataFrame:
    ranked = top_n_with_ties(
        group_sum(pairs, PAIR, "count", drop_null_keys=False), ["state"], "count", n
    )
    return sort_rows(ranked, "state", "rank", "vaccine")


def _rank_by_name(pairs: DataFrame, n: int) -> DataFrame:
    ranked = top_n_exact(
        group_sum(pairs, PAIR, "count", drop_null_keys=False),
        ["state"],
        "count",
        "vaccine",
        n,
    )
    return sort_rows(ranked, "state", "position").drop("position")


def _rank_by_first_seen(pairs: DataFrame, n: int) -> DataFrame:
    ranked = top_n_first_seen(
        pairs, ["state"], "vaccine", "first_seen", n, weight="count"
    )
    return sort_rows(ranked, "state", "position").drop("position")


DEFAULT = RuleSet("default", False, _clean_default, _rank_with_ties)
TRIMMED = RuleSet("trimmed", True, _clean_trimmed, _rank_by_name)
FIRST_SEEN = RuleSet("first_seen", True, _clean_first_seen, _rank_by_first_seen)
RULE_SETS = (DEFAULT, TRIMMED, FIRST_SEEN)


def count_raw_pairs(
    df: DataFrame,
    group_col: ColumnOrName,
    item_col: ColumnOrName,
    seq: ColumnOrName | None = None,
    by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return ``(*by, state, vaccine, count)`` for the uncleaned values, plus ``first_seen`` if ``seq`` is given."""
    keys = [
        *by,
        as_column(group_col).alias("state"),
        as_column(item_col).alias("vaccine"),
    ]
    if seq is None:
        return group_count(df, keys)
    return df.groupBy(*keys).agg(
        F.count("*").alias("count"), F.min(seq).alias("first_seen")
    )


def top_items(
    df: DataFrame, group_col: ColumnOrName, item_col: ColumnOrName, n: int = TOP_N
) -> DataFrame:
    """Return ``(state, vaccine, count, rank)`` under the default rules, ordered by state and rank."""
    return DEFAULT.rank(DEFAULT.clean(count_raw_pairs(df, group_col, item_col)), n)


def top_items_trimmed(
    df: DataFrame, group_col: ColumnOrName, item_col: ColumnOrName, n: int = TOP_N
) -> DataFrame:
    """Return ``(state, vaccine, count)`` under the trimmed rules, ordered by state and descending count."""
    return TRIMMED.rank(TRIMMED.clean(count_raw_pairs(df, group_col, item_col)), n)


def top_items_first_seen(
    df: DataFrame,
    group_col: ColumnOrName,
    item_col: ColumnOrName,
    seq: ColumnOrName,
    n: int = TOP_N,
) -> DataFrame:
    """Return ``(state, vaccine, count)`` under the first-seen rules, where ``seq`` defines the input order."""
    return FIRST_SEEN.rank(
        FIRST_SEEN.clean(count_raw_pairs(df, group_col, item_col, seq)), n
    )


def clean_doses(doses: DataFrame, *columns: str) -> DataFrame:
    """Return ``(*columns, state, vaccine)`` for every dose record that is valid under the default rules."""
    passthrough_cols = {name: name for name in columns}
    return DEFAULT.clean(
        project_columns(
            doses, **passthrough_cols, state="paciente_uf", vaccine="vacina_nome"
        )
    )


def dose_counts(doses: DataFrame, **by: ColumnOrName) -> DataFrame:
    """Aggregate dose records to ``(*by, state, vaccine, count)`` under the default rules."""
    keys = [as_column(value).alias(name) for name, value in by.items()]
    raw_counts = count_raw_pairs(doses, "paciente_uf", "vacina_nome", by=keys)
    return group_sum(
        DEFAULT.clean(raw_counts), [*by, *PAIR], "count", drop_null_keys=False
    )


def vaccine_counts(doses: DataFrame, **by: ColumnOrName) -> DataFrame:
    """Aggregate dose records to ``(*by, vaccine, count)``, excluding those missing a label or any ``by`` value."""
    valid_doses = drop_empty(doses, [*by.values(), "vacina_nome"])
    return group_count(
        project_columns(valid_doses, **by, vaccine=extract_label_regex("vacina_nome")),
        [*by, "vaccine"],
    )
