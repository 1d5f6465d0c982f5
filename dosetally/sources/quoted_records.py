"""Parallel reader for exports whose quoted fields contain line breaks.

Whether a line break ends a record depends on every quote before it, which is why Spark's ``multiLine``
option reads each file in one task. This reader distributes a file of any size across the cluster:

* A line that ends in a closing quote ends a record regardless of the preceding quote state. Nearly all lines
  of a quoted export are such "plain" lines. They are processed without a shuffle.
* Each remaining ("irregular") line is reduced to a state transition of two flags: whether it ends inside quotes
  if it starts outside them, and if it starts inside. Composing the transitions within blocks of lines, and then
  across blocks, gives the actual quote state of every line. Only these lines are shuffled and merged into records.

The files are scanned twice: once to count lines and extract the irregular ones, and once to read the plain lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from dosetally.functions.delimited import (
    ends_inside_quotes,
    field_count,
    has_quoted_ends,
)
from dosetally.operators.joins import as_lookup
from dosetally.operators.ranking import first_n
from dosetally.sources.export_files import ExportFiles
from dosetally.workspace import checkpoint

BLOCK_LINES = 250_000

_BLOCK_KEYS = ["file_name", "block"]
_RECORD_KEYS = ["file_name", "previous_end"]
_ENTRY_STATES = ("outside", "inside")
_PAGE_LINES = 4096


class QuotedRecords:
    """Reader for the records in a set of exports. The record starting on a file's first line is its header.

    An unclosed quote extends to the end of its file. Empty lines outside quotes are skipped.
    """

    def __init__(self, exports: ExportFiles, block_lines: int = BLOCK_LINES):
        lines, irregular_lines = exports.sift_lines(~has_quoted_ends("line_text"))
        self._plain = lines.filter(
            has_quoted_ends("line_text") & (F.col("line_no") > 1)
        )
        self._lengths = irregular_lines.filter(F.col("line_no") == 1).select(
            "file_name", "last_line_no"
        )
        self._traced = _mark_record_boundaries(irregular_lines, block_lines)

    def headers(self) -> DataFrame:
        """Return ``(file_name, header_text)``. The files are only rescanned if a header has an unclosed quote."""
        headers = checkpoint(
            _join_lines(self._traced.filter(F.col("previous_end") == 0))
        )
        if not headers.filter(F.col("tail_line_no").isNotNull()).isEmpty():
            headers = self._with_headers(None).filter(F.col("line_no") == 1)
        return headers.select("file_name", F.col("record_text").alias("header_text"))

    def records(self, fields: Sequence[int] | None = None) -> DataFrame:
        """Return ``(file_name, line_no, line_count, record_text)`` per data record; ``line_no`` is its first line.

        If ``fields`` (zero-based positions) is given, only those fields are guaranteed complete in ``record_text``.
        Lines entirely within other fields are not collected, no matter how many lines an unclosed quote spans.
        """
        return self._with_headers(fields).filter(F.col("line_no") > 1)

    def numbered(self) -> DataFrame:
        """Return :meth:`records` with a one-based ``record_no`` per export, without sorting the records.

        The record number is the line number minus the header and any earlier continuation or empty lines.
        Those skipped lines are looked up by page (a fixed-size range of lines).
        """
        line_no = F.col("line_no")
        join_keys = ["file_name", "page"]
        page = F.floor(line_no / _PAGE_LINES).alias("page")
        skipped_lines = self._traced.filter(
            (F.col("continues") | (F.col("line_text") == "")) & (line_no > 1)
        )
        skipped_by_page = skipped_lines.groupBy("file_name", page).agg(
            F.collect_list("line_no").alias("idle")
        )
        all_pages = F.sequence(F.lit(0), F.floor(F.col("last_line_no") / _PAGE_LINES))
        preceding_window = (
            Window.partitionBy("file_name")
            .orderBy("page")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        page_offsets = (
            self._lengths.select("file_name", F.explode(all_pages).alias("page"))
            .join(skipped_by_page, join_keys, "left")
            .withColumn("idle", F.coalesce("idle", F.array()))
            .withColumn(
                "idle_before",
                F.zeroifnull(F.sum(F.size("idle")).over(preceding_window)),
            )
        )
        record_no = (
            line_no
            - 1
            - F.col("idle_before")
            - F.size(F.filter("idle", lambda x: x < line_no))
        )
        paged_records = (
            self.records()
            .withColumn("page", page)
            .join(as_lookup(page_offsets), join_keys)
        )
        return paged_records.withColumn("record_no", record_no).drop(
            "page", "idle", "idle_before"
        )

    def _with_headers(self, fields: Sequence[int] | None) -> DataFrame:
        is_single_line = ~F.col("continues") & F.col("ends_record")
        fragments = self._traced.filter(~is_single_line)
        merged = checkpoint(
            _join_lines(
                fragments
                if fields is None
                else _prune_lines_to_fields(fragments, fields)
            )
        )
        single_lines = self._traced.filter(is_single_line & (F.col("line_text") != ""))

        # In a malformed file, an unclosed quote can extend into a plain line, which then ends the record.
        head = F.struct("line_no", "line_count", "record_text").alias("head")
        heads = merged.dropna(subset="tail_line_no").select(
            "file_name", F.col("tail_line_no").alias("line_no"), head
        )
        plain_records = self._plain.join(
            as_lookup(heads), ["file_name", "line_no"], "left"
        ).select(
            "file_name",
            F.coalesce("head.line_no", "line_no").alias("line_no"),
            F.coalesce("head.line_count", F.lit(1)).alias("line_count"),
            F.coalesce(
                F.concat("head.record_text", F.lit("\n"), "line_text"), "line_text"
            ).alias("record_text"),
        )
        complete = merged.filter(F.col("tail_line_no").isNull()).select(
            plain_records.columns
        )
        return plain_records.union(
            single_lines.select("file_name", "line_no", F.lit(1), "line_text")
        ).union(complete)


def _mark_record_boundaries(lines: DataFrame, block_lines: int) -> DataFrame:
    """Mark each line with ``continues``, ``ends_record`` and ``previous_end`` (the last preceding record end).

    All lines of a record share the same ``previous_end``. Each block is evaluated for both entry states,
    outside and inside quotes; :func:`_block_entry_states` then determines which result applies.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    text = F.col("line_text")
    transitions = _with_placeholder_rows(lines, block_lines).withColumns(
        {
            "open_if_outside": text.isNotNull()
            & text.contains('"')
            & ends_inside_quotes(text),
            "open_if_inside": text.isNotNull()
            & (~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text))),
        }
    )
    line_states = checkpoint(
        _compose_transitions(transitions, block_window).withColumns(
            {
                f"end_if_{state}": _last_record_end(state).over(preceding_window)
                for state in _ENTRY_STATES
            }
            | {
                f"was_open_if_{state}": F.lag(f"open_if_{state}").over(block_window)
                for state in _ENTRY_STATES
            }
        )
    )
    return line_states.join(
        as_lookup(_block_entry_states(line_states)), _BLOCK_KEYS
    ).select(
        "file_name",
        "line_no",
        "line_text",
        F.coalesce(_select_by_entry_state("was_open"), "entered_inside").alias(
            "continues"
        ),
        (~_select_by_entry_state("open")).alias("ends_record"),
        F.coalesce(_select_by_entry_state("end"), "end_before_block", F.lit(0)).alias(
            "previous_end"
        ),
    )


def _with_placeholder_rows(lines: DataFrame, block_lines: int) -> DataFrame:
    """Assign block numbers and add a null-text placeholder for each plain line directly after one of ``lines``.

    Like the plain line it represents, a placeholder ends a record, so quote state never carries across omitted lines.
    """
    line_no = F.col("line_no")
    offsets = F.when(line_no < F.col("last_line_no"), F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    is_original = F.col("offset") == 0
    candidates = (
        lines.withColumn("offset", F.explode(offsets))
        .withColumns(
            {
                "line_no": line_no + F.col("offset"),
                "line_text": F.when(is_original, F.col("line_text")),
            }
        )
        .withColumn("block", F.floor(line_no / block_lines))
    )
    previous_line_no = F.lag("line_no").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no", "offset")
    )
    return (
        candidates.withColumn("repeated", previous_line_no.eqNullSafe(line_no))
        .filter(~F.col("repeated"))
        .select(*_BLOCK_KEYS, "line_no", "line_text")
    )


def _compose_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each step's two transition flags with the composition of all steps up to and including it.

    A step preserves the quote state, toggles it, or resets it to a fixed value. The current state is therefore
    the value from the last reset, inverted once for each subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside = F.col("open_if_outside")
    if_inside = F.col("open_if_inside")
    flipped = F.col("flipped")
    return (
        steps.withColumn(
            "flipped", F.count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
        )
        .withColumn(
            "anchor",
            F.last(F.when(if_outside == if_inside, if_outside != flipped), True).over(
                running_window
            ),
        )
        .withColumns(
            {
                f"open_if_{state}": F.coalesce("anchor", F.lit(state == "inside"))
                != flipped
                for state in _ENTRY_STATES
            }
        )
        .drop("flipped", "anchor")
    )


def _block_entry_states(line_states: DataFrame) -> DataFrame:
    """Return one row per block with whether it starts inside quotes and where the last preceding record ended."""
    blocks = line_states.groupBy(*_BLOCK_KEYS).agg(
        *[
            F.max_by(f"open_if_{state}", "line_no").alias(f"open_if_{state}")
            for state in _ENTRY_STATES
        ],
        *[_last_record_end(state).alias(f"end_if_{state}") for state in _ENTRY_STATES],
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    end_before_block = F.max(_select_by_entry_state("end")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _compose_transitions(blocks, file_window)
        .withColumn(
            "entered_inside", F.lag("open_if_outside", default=False).over(file_window)
        )
        .select(
            *_BLOCK_KEYS, "entered_inside", end_before_block.alias("end_before_block")
        )
    )


def _last_record_end(entry_state: str) -> Column:
    """Build an aggregate for the last line that ends a record, assuming its block starts in ``entry_state``."""
    return F.max(F.when(~F.col(f"open_if_{entry_state}"), F.col("line_no")))


def _select_by_entry_state(prefix: str) -> Column:
    """Select ``<prefix>_if_inside`` or ``<prefix>_if_outside`` according to the block's actual entry state."""
    return F.when(F.col("entered_inside"), F.col(f"{prefix}_if_inside")).otherwise(
        F.col(f"{prefix}_if_outside")
    )


def _prune_lines_to_fields(fragments: DataFrame, fields: Sequence[int]) -> DataFrame:
    """Drop continuation lines that neither belong to one of ``fields`` nor contain a separator needed to locate them.

    Only a record's first few lines with a separator are needed to determine which field each of its lines starts in.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    max_field = max(fields)
    separator_count = (
        field_count(
            F.when(F.col("continues"), F.concat(F.lit('"'), text)).otherwise(text)
        )
        - 1
    )
    with_counts = fragments.withColumn("separators", separator_count)
    leading = first_n(
        with_counts.filter(F.col("separators") > 0),
        _RECORD_KEYS,
        ["line_no"],
        max_field + 1,
    )
    boundaries = leading.groupBy(*_RECORD_KEYS).agg(
        F.collect_list(F.struct("line_no", "separators")).alias("turns")
    )
    preceding_counts = F.filter(
        "turns", lambda boundary: boundary["line_no"] < line_no
    )["separators"]
    field = F.zeroifnull(
        F.aggregate(preceding_counts, F.lit(0), lambda acc, x: acc + x)
    )
    keep = (
        ~F.col("continues")
        | text.isNull()
        | field.isin(*fields)
        | ((F.col("separators") > 0) & (field <= max_field))
    )
    return with_counts.join(as_lookup(boundaries), _RECORD_KEYS, "left").filter(keep)


def _join_lines(fragments: DataFrame) -> DataFrame:
    """Concatenate lines into one row per record.

    If a record ends on a plain line, ``tail_line_no`` identifies that line and ``record_text`` excludes it.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return fragments.groupBy(*_RECORD_KEYS).agg(
        F.min("line_no").alias("line_no"),
        F.count("*").cast("int").alias("line_count"),
        F.array_join(sorted_lines["line_text"], "\n").alias("record_text"),
        F.max(F.when(F.col("line_text").isNull(), F.col("line_no"))).alias(
            "tail_line_no"
        ),
    )
