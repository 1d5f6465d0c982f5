"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Tasks hash each document window, probe
the index and verify every hit against the actual words, which avoids both shuffling documents and false positives.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.llm.frames import (
    map_texts,
    make_struct_array,
    unique_column_name,
    with_struct_fields,
)
from dosetally.llm.words import (
    ALPHANUMERIC,
    UTF8_CONTINUATION,
    Words,
    count_between,
    expand_groups,
    lists_by_owner,
)
from dosetally.operators.joins import checkpoint_measured
from dosetally.workspace import checkpoint_as_table

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 128 * 1024 * 1024

_ENTRY_BYTES = 56
_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``(item_id, text)`` items in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    - ``item_ids``: the ids of items with a matching window, as sorted, distinct strings;
    - ``spans``: the runs of matched words, as zero-based word indices and code point ranges ``[start, end)``.

    Null and empty texts have no words, so they never match on either side. Items with the same id count as one
    item; items with a null id still match but are not listed. Every document, including duplicates, is scanned in
    full. An index larger than ``max_index_bytes`` is sharded, with one pass over the documents per shard.
    """
    temp_col = unique_column_name(docs, "_findings")
    return with_struct_fields(
        _with_contamination(docs, temp_col, benchmark, window_words, max_index_bytes),
        F.col(temp_col),
    ).drop(temp_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove the ``"documents"`` flagged by :func:`find_contamination`, or only their contaminated ``"spans"``.

    The schema is preserved, and rows without a match are unchanged, including those with null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    temp_col = unique_column_name(docs, "_findings")
    annotated_df = _with_contamination(
        docs, temp_col, benchmark, window_words, max_index_bytes
    )
    spans = F.col(temp_col)["spans"]
    if remove == "documents":
        return annotated_df.filter(F.size(spans) == 0).drop(temp_col)
    cleaned_text = map_texts(lambda: _remove_spans, "string", spans)
    return annotated_df.withColumn("text", F.coalesce(cleaned_text, "text")).drop(
        temp_col
    )


def _with_contamination(
    docs: DataFrame, output_col: str, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError("A window needs at least one word.")
    phrases = map_texts(
        lambda: partial(_extract_item_windows, width=width), "array<string>"
    )
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), phrases.alias("phrases")
    )
    windows_df = checkpoint_measured(
        items_df.select("item_id", F.explode("phrases").alias("phrase")).distinct()
    ).rows
    num_shards = _count_index_shards(windows_df, max_bytes)
    annotated_df = docs.withColumn(
        output_col, F.lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
    )
    for shard_id in range(num_shards):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(windows_df.filter(_index_shard_id(num_shards) == shard_id))
        )
        annotated_df = annotated_df.withColumn(
            output_col, _contamination_column(index, F.col(output_col))
        )
        if shard_id < num_shards - 1:
            annotated_df = checkpoint_as_table(annotated_df)
            index.unpersist()
    return annotated_df


def _index_shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("phrase", "item_id"), F.lit(num_shards))


def _count_index_shards(windows_df: DataFrame, max_bytes: int) -> int:
    """Find a shard count at which every shard either fits in ``max_bytes`` or contains a single window."""
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", "phrase", "item_id")) + _ENTRY_BYTES
    )
    num_shards = 1
    while True:
        sizes_df = windows_df.groupBy(_index_shard_id(num_shards)).agg(
            F.when(F.count("*") > 1, size_bytes).alias("bytes")
        )
        largest_shard_bytes = sizes_df.agg(F.max("bytes")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            return num_shards
        num_shards = math.ceil(num_shards * largest_shard_bytes / max_bytes)


def _normalised_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _extract_item_windows(texts: pa.Array, width: int) -> pa.Array:
    words = _normalised_words(texts)
    window_starts, _ = words.windows(width, short_texts=True)
    return lists_by_owner(
        words.phrases(window_starts, width), words.owner[window_starts], len(texts)
    )


def _build_index(windows_df: DataFrame) -> dict:
    """Build an index of distinct windows sorted by hash, with a prefilter on the low hash bits to reject misses."""
    table = (
        windows_df.groupBy("phrase")
        .agg(F.collect_list("item_id").alias("item_ids"))
        .toArrow()
    )
    phrases, item_ids = (column.combine_chunks() for column in table.columns)
    hashes = np.zeros(len(phrases), np.uint64)
    widths = set()
    for start in range(0, len(phrases), 10_000):
        words = _normalised_words(phrases.slice(start, 10_000))
        for width in np.unique(words.counts).tolist():
            window_starts, window_hashes = words.windows(width)
            is_full_phrase = words.counts[words.owner[window_starts]] == width
            hashes[start + words.owner[window_starts[is_full_phrase]]] = window_hashes[
                is_full_phrase
            ]
            widths.add(width)
    prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
    prefilter[hashes.view(np.int64) & (len(prefilter) - 1)] = True
    order = np.argsort(hashes)
    return {
        "widths": sorted(widths),
        "present": prefilter,
        "hashes": hashes[order],
        "phrases": phrases.take(order),
        "item_ids": item_ids.take(order),
    }


def _contamination_column(index: Broadcast, previous: Column) -> Column:
    return map_texts(
        lambda: partial(_scan, index.value),
        _CONTAMINATION_SCHEMA,
        previous["spans"],
        previous["item_ids"],
    )


def _scan(
    index: dict, texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
) -> pa.Array:
    """Scan a batch of texts against one index shard and merge the matches with those from previous shards."""
    words = _normalised_words(texts)
    span_doc_indices, _ = expand_groups(
        pc.list_value_length(previous_spans).fill_null(0).to_numpy()
    )
    span_starts, span_lengths, *_ = (
        field.to_numpy() for field in previous_spans.flatten().flatten()
    )
    hit_mask = words.covered(words.first[span_doc_indices] + span_starts, span_lengths)
    item_ids_by_doc = [set(ids or ()) for ids in previous_item_ids.to_pylist()]
    for width in index["widths"]:
        window_starts, entries = _find_verified_hits(index, words, width)
        hit_mask |= words.covered(window_starts, width)
        doc_indices, entries = np.unique([words.owner[window_starts], entries], axis=1)
        for doc_index, item_ids in zip(
            doc_indices.tolist(), index["item_ids"].take(entries).to_pylist()
        ):
            item_ids_by_doc[doc_index].update(item_ids)
    return make_struct_array(
        n_words=words.counts,
        n_hit=count_between(hit_mask, words.first),
        item_ids=pa.array(map(sorted, item_ids_by_doc), pa.list_(pa.string())),
        spans=_build_hit_spans(words, hit_mask),
    )


def _find_verified_hits(
    index: dict, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and index position of each window that exactly matches a benchmark window."""
    window_starts, hashes = words.windows(width)
    candidate_mask = index["present"][
        hashes.view(np.int64) & (len(index["present"]) - 1)
    ]
    low, high = (
        np.searchsorted(index["hashes"], hashes[candidate_mask], side)
        for side in ("left", "right")
    )
    candidates, offsets = expand_groups(high - low)
    window_starts = window_starts[candidate_mask][candidates]
    entries = low[candidates] + offsets
    is_match = pc.equal(
        words.phrases(window_starts, width), index["phrases"].take(entries)
    ).to_numpy(zero_copy_only=False)
    return window_starts[is_match], entries[is_match]


def _build_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.Array:
    hit_indices = np.flatnonzero(hit_mask)
    run_ids = hit_indices - np.arange(len(hit_indices)) + words.owner[hit_indices]
    _, run_starts, span_lengths = np.unique(
        run_ids, return_index=True, return_counts=True
    )
    span_starts = hit_indices[run_starts]
    doc_indices = words.owner[span_starts]
    byte_offsets = np.array(
        [
            words.text_starts[doc_indices],
            words.starts[span_starts],
            words.ends[span_starts + span_lengths - 1],
        ]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(words.marked(UTF8_CONTINUATION)), byte_offsets
    )
    spans = make_struct_array(
        first_word=span_starts - words.first[doc_indices],
        n_words=span_lengths,
        start=start - doc_start,
        end=end - doc_start,
    )
    return lists_by_owner(spans, doc_indices, len(words.counts))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, or null if it has no spans."""

    def strip_spans(text: str, doc_spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        [
            strip_spans(text.as_py(), doc_spans) if doc_spans else None
            for text, doc_spans in zip(texts, spans.to_pylist())
        ]
    )
