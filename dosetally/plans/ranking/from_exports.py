"""Rank the most administered vaccines per state directly from export files."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.campaign import ROLE_KEYWORDS
from dosetally.functions.delimited import select_fields, split_fields
from dosetally.operators.columns import column_position, named_position
from dosetally.operators.ranking import TOP_N
from dosetally.plans.ranking.rules import (
    DEFAULT,
    FIRST_SEEN,
    PAIR,
    TRIMMED,
    RuleSet,
    count_raw_pairs,
)
from dosetally.plans.ranking.timed_run import RankingRun, Stage, finish_ranking
from dosetally.sources.csv_files import csv_scan_truncated
from dosetally.sources.export_files import ExportFiles, Exports
from dosetally.sources.quoted_records import QuotedRecords

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Binding:
    """A header and the zero-based positions of the state and vaccine columns, assumed to apply to every export."""

    header: Sequence[str]
    positions: tuple[int, int]

    @classmethod
    def find(
        cls, header: Sequence[str], columns: Mapping[str, str] | None = None
    ) -> "Binding":
        """Resolve both columns and log their names. Any not specified in ``columns`` are matched by keyword."""
        columns = columns or {}
        if unknown := columns.keys() - set(PAIR):
            raise ValueError(
                f"Only {' and '.join(PAIR)} can be named, not {sorted(unknown)}."
            )
        state_idx, vaccine_idx = (
            (
                named_position(header, columns[role])
                if role in columns
                else column_position(header, *ROLE_KEYWORDS[role])
            )
            for role in PAIR
        )
        log.info(
            "States come from %r and vaccines from %r",
            header[state_idx],
            header[vaccine_idx],
        )
        return cls(header, (state_idx, vaccine_idx))

    @property
    def columns(self) -> list[str]:
        """Column names for the read schema: the lowercased header name if valid and unique, else ``_c<index>``."""
        names = [name.lower() for name in self.header]
        return [
            (
                name
                if name.isidentifier() and name[0] != "_" and names.count(name) == 1
                else f"_c{i}"
            )
            for i, name in enumerate(names)
        ]

    @property
    def bound_columns(self) -> list[str]:
        """The state and vaccine column names from :attr:`columns`."""
        return [self.columns[i] for i in self.positions]

    def scan(self, exports: ExportFiles) -> DataFrame:
        """Read the export lines that have both values, mapping fields to :attr:`columns` by position."""
        return csv_scan_truncated(
            exports.spark,
            exports.path,
            self.bound_columns,
            columns=self.columns,
            lineSep=exports.line_end,
        )


def rank_exports(
    spark: SparkSession,
    source: Exports,
    rule_sets: Sequence[RuleSet] = (DEFAULT,),
    n: int = TOP_N,
    columns: Mapping[str, str] | None = None,
) -> list[RankingRun]:
    """Rank the exports from a file, glob or folder under each of ``rule_sets``.

    Columns are resolved once, from the header of the first export. Use ``columns`` to name them explicitly, e.g.
    ``{"state": "local_uf"}``. Rule sets with the same ``multiline`` setting share one read of the files, so they
    report the same read duration.
    """
    exports = ExportFiles.of(spark, source)
    binding = Binding.find(exports.header, columns)
    readers = {
        False: lambda: _count_lines(exports, binding),
        True: lambda: _count_records(exports, binding),
    }
    read_stages = {
        mode: Stage.run(readers[mode])
        for mode in sorted({rules.multiline for rules in rule_sets})
    }
    return [
        finish_ranking(read_stages[rules.multiline], rules, n) for rules in rule_sets
    ]


def top_vaccines_by_state(
    spark: SparkSession, source: Exports, n: int = TOP_N, **columns: str
) -> DataFrame:
    """Return ``(state, vaccine, count, rank)`` for the top ``n`` ranks per state, keeping ties."""
    return rank_exports(spark, source, [DEFAULT], n, columns)[0].ranking


def top_vaccines_trimmed(
    spark: SparkSession, source: Exports, n: int = TOP_N, **columns: str
) -> DataFrame:
    """Return up to ``n`` ``(state, vaccine, count)`` rows per state, dropping null markers and trimming labels."""
    return rank_exports(spark, source, [TRIMMED], n, columns)[0].ranking


def top_vaccines_first_seen(
    spark: SparkSession, source: Exports, n: int = TOP_N, **columns: str
) -> DataFrame:
    """Return up to ``n`` ``(state, vaccine, count)`` rows per state, breaking ties by input order.

    Hyphenated names are preserved.
    """
    return rank_exports(spark, source, [FIRST_SEEN], n, columns)[0].ranking


def _count_lines(exports: ExportFiles, binding: Binding) -> DataFrame:
    return count_raw_pairs(binding.scan(exports), *binding.bound_columns)


def _count_records(exports: ExportFiles, binding: Binding) -> DataFrame:
    """Count raw pairs per file, so the first occurrence is a simple ``min(line_no)`` and needs no sort."""
    positions = sorted(set(binding.positions))
    records = QuotedRecords(exports).records(positions)
    counts = records.groupBy(
        "file_name", select_fields("record_text", positions).alias("pair")
    ).agg(F.count("*").alias("count"), F.min("line_no").alias("line_no"))
    pair_cols = [
        split_fields("pair")[positions.index(pos)].alias(name)
        for name, pos in zip(PAIR, binding.positions)
    ]
    return counts.select(
        *pair_cols, "count", F.struct("file_name", "line_no").alias("first_seen")
    )
