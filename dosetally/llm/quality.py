"""Document quality filtering based on text statistics and line-level boilerplate classification."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.llm.fitting import collect_examples, sample_labels
from dosetally.llm.frames import (
    map_texts,
    make_struct_array,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from dosetally.llm.line_crf import LineCrf
from dosetally.llm.words import (
    ALPHANUMERIC,
    UTF8_CONTINUATION,
    Words,
    byte_class,
    count_between,
    hash_spans,
    lists_by_owner,
    mix,
    offsets,
)

# Line features and their initial weights. Positive weights favour content over boilerplate.
LINE_FEATURES = {
    "bias": 0.0,
    "log_words": 0.4,
    "ends_sentence": 1.0,
    "symbol_share": -10.0,
    "digit_share": -3.0,
    "capital_share": -3.0,
    "bare_punctuation_share": -6.0,
    "stutter_share": -6.0,
    "repeats_a_line": -1.0,
    "site_phrase": -3.0,
}
DEFAULT_LINE_MODEL = LineCrf(
    np.array(list(LINE_FEATURES.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Phrases typical of web page headers, footers and navigation.
_BOILERPLATE_PATTERN = (
    "©|all rights reserved|privacy policy|terms of (?:use|service)|uses? cookies|enable javascript|click here"
    "|skip to content|sign (?:in|up)\\b|subscribe|read more|share on"
)
_SYMBOLS = byte_class("#*$%&|<>")
_DIGITS = byte_class(string.digits)
_CAPITALS = byte_class(string.ascii_uppercase)
_ENDS_SENTENCE = np.frombuffer(byte_class(".!?\"'", non_ascii=True), bool)
_IS_ALPHANUMERIC = np.frombuffer(ALPHANUMERIC, bool)
_REPEAT_WINDOW = 5
_RUN_LINES = 2
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5

    def verdicts(self, metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        failed = (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return {
            "base_failed": failed,
            "kept": ~failed & (metrics["content_share"] >= self.min_content_share),
        }


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
) -> LineCrf:
    """Fit the line model on at most ``max_documents`` whole documents and ``max_lines`` lines in total.

    ``labels`` has ``doc_id`` and ``quality``. All lines of a high-quality document (1) are labelled as content.
    Low-quality documents (0) also contain normal lines, so their lines are labelled as boilerplate only where an
    initial fit on shuffled lines agrees. The final fit uses short runs of lines interleaved from all documents, so
    the model sees both same-label and cross-label transitions. Null labels are ignored, and conflicting labels
    resolve to 1. Returns ``DEFAULT_LINE_MODEL`` unless both classes are present.
    """
    labelled = docs.select("doc_id", "text").join(
        sample_labels(labels, "quality", max_documents), "doc_id"
    )
    features = map_texts(lambda: _extract_line_features, "array<double>").alias(
        "features"
    )
    examples = labelled.select(F.xxhash64(row_key()).alias("draw"), "label", features)
    sample = collect_examples(
        examples,
        F.expr(f"size(features) div {len(LINE_FEATURES)}"),
        max_documents,
        max_lines,
    )
    lines = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(LINE_FEATURES))
    )
    is_content = np.repeat(sample["label"].to_numpy(), sample["size"].to_numpy())

    def fit(order: np.ndarray) -> LineCrf:
        return (
            DEFAULT_LINE_MODEL.refit(lines[order], is_content[order])
            if len(set(is_content)) == 2
            else DEFAULT_LINE_MODEL
        )

    line_order, run_order = (
        np.argsort(mix(np.arange(len(lines)) // size), kind="stable")
        for size in (1, _RUN_LINES)
    )
    is_content[line_order] |= fit(line_order).decode(
        lines[line_order], np.array([0, len(lines)])
    )
    return fit(run_order)


def evaluate_quality(
    docs: DataFrame, model: LineCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full text, in one pass without a shuffle.

    Words are split on ASCII whitespace, and lines on line feeds. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in 5-grams that occur more than once in the text;
    - ``boilerplate_lines``: zero-based indices of the lines that ``model`` classifies as boilerplate.
      Blank lines are skipped, and ties resolve to content;
    - ``content_share``: the fraction of ``word_chars`` in non-boilerplate lines;
    - ``base_failed``: too few words, or more than ``max_repeat_percent`` of them repeated;
    - ``kept``: not ``base_failed``, and a content share of at least ``min_content_share``.

    Null and empty texts have all-zero metrics and fail. Each row is evaluated independently, regardless of its id.
    """
    with_metrics = with_struct_fields(docs, _metrics_column(model))
    return with_metrics.withColumns(
        rules.verdicts(F.struct("n_words", "n_repeat_words", "content_share"))
    )


def drop_low_quality(
    docs: DataFrame, model: LineCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that :func:`evaluate_quality` marks as ``kept``, preserving the input schema."""
    temp_col = unique_column_name(docs, "_measures")
    return (
        docs.withColumn(temp_col, _metrics_column(model))
        .filter(rules.verdicts(F.col(temp_col))["kept"])
        .drop(temp_col)
    )


def _metrics_column(model: LineCrf) -> Column:
    return map_texts(lambda: partial(_compute_metrics, model), _METRICS_SCHEMA)


class _LineBatch:
    """The non-blank lines in a batch of texts. The lines of text ``t`` start at index ``first[t]``."""

    def __init__(self, words: Words):
        self._words = words
        self._bytes = np.frombuffer(words.data, np.uint8)
        line_starts = np.append(0, np.flatnonzero(self._bytes == ord("\n")) + 1)
        first_words = np.searchsorted(words.starts, line_starts)
        non_blank = np.flatnonzero(np.diff(first_words))
        self._cuts = np.append(line_starts[non_blank], line_starts[-1])
        self._first_words = np.append(first_words[non_blank], len(words))

        self.owner = words.owner[self._first_words[:-1]]
        self.first = np.searchsorted(self._cuts[:-1], words.text_starts)
        self.number = (
            non_blank - np.searchsorted(line_starts, words.text_starts)[self.owner]
        )
        self.chars = np.diff(
            offsets(words.ends - words.starts)[self._first_words]
        ) - self._count(UTF8_CONTINUATION)
        self.symbols = self._count(_SYMBOLS)
        hashes = hash_spans(
            words.data, line_starts[non_blank], line_starts[non_blank + 1]
        ) + mix(self.owner)
        self.is_repeat = np.ones(len(non_blank), bool)
        self.is_repeat[np.unique(hashes, return_index=True)[1]] = False

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``LINE_FEATURES`` order."""
        words = self._words
        n_words = np.diff(self._first_words)
        first_byte = self._bytes[words.starts]
        last_byte = self._bytes[words.ends - 1]
        is_punctuation = ~(_IS_ALPHANUMERIC[first_byte] | _IS_ALPHANUMERIC[last_byte])
        repeats_previous = words.hashes() == np.roll(words.hashes(), 1)
        repeats_previous[self._first_words[:-1]] = False
        has_boilerplate = pc.match_substring_regex(
            words.pieces(self._cuts), _BOILERPLATE_PATTERN, ignore_case=True
        )
        values = {
            "bias": np.ones(len(n_words)),
            "log_words": np.log(n_words),
            "ends_sentence": _ENDS_SENTENCE[last_byte[self._first_words[1:] - 1]],
            "symbol_share": self.symbols / self.chars,
            "digit_share": self._count(_DIGITS) / self.chars,
            "capital_share": self._count(_CAPITALS) / self.chars,
            "bare_punctuation_share": count_between(is_punctuation, self._first_words)
            / n_words,
            "stutter_share": count_between(repeats_previous, self._first_words)
            / n_words,
            "repeats_a_line": self.is_repeat,
            "site_phrase": has_boilerplate.to_numpy(zero_copy_only=False),
        }
        return np.column_stack([values[name] for name in LINE_FEATURES])

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(values)[self.first])

    def _count(self, byte_table: bytes) -> np.ndarray:
        return count_between(self._words.marked(byte_table), self._cuts)


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = _LineBatch(Words(texts))
    return pa.ListArray.from_arrays(
        lines.first * len(LINE_FEATURES), lines.features().ravel()
    )


def _compute_metrics(model: LineCrf, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    lines = _LineBatch(words)
    is_content = model.decode(lines.features(), lines.first)
    word_chars = lines.sum_by_text(lines.chars)
    return make_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=lines.sum_by_text(lines.symbols),
        n_dup_lines=lines.sum_by_text(lines.is_repeat),
        n_repeat_words=count_between(_in_repeated_window(words), words.first),
        content_share=lines.sum_by_text(lines.chars * is_content)
        / np.maximum(word_chars, 1),
        boilerplate_lines=lists_by_owner(
            lines.number[~is_content], lines.owner[~is_content], len(texts)
        ),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(_REPEAT_WINDOW)
    hashes += words.owner[window_starts].astype(np.uint64)
    order = np.argsort(hashes)
    equals_next = np.flatnonzero(np.diff(hashes[order]) == 0)
    return words.covered(
        window_starts[order[np.append(equals_next, equals_next + 1)]], _REPEAT_WINDOW
    )
