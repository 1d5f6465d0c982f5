"""Find rows with potentially duplicate keys using a pair of blocked Bloom filters.

Each key sets one bit in each of five lanes of a 64-bit word. It is added to the seen-once filter, and to the
seen-twice filter if already present in the first. Both are stored as tables of pages and scale with the input; no
task holds more than one page of the merged filters. Duplicates are rare, so the seen-twice pages are sparse and are
compacted by folding before use.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.operators.joins import as_lookup

BITS_PER_KEY = 12

_LANE_BITS = 12
_LANES = range(0, 5 * _LANE_BITS, _LANE_BITS)
_PAGE_WORDS = 1024
_MAX_BITS_PER_FOLDED_WORD = 16


def find_candidate_duplicates(
    df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
) -> DataFrame:
    """Return all rows of the materialised ``df`` with a duplicate ``key``, at a false positive rate of about 1%.

    The seen-twice filter is broadcast if its measured size allows, which avoids shuffling the rows. Otherwise it
    is joined to the rows by page.
    """
    n_pages = max(1, math.ceil(df.count() * bits_per_key / (64 * _PAGE_WORDS)))
    mask_sql = " | ".join(
        f"shiftleft(1L, {shift} + int(pmod(shiftright(_bit_hash, {shift}), {_LANE_BITS})))"
        for shift in _LANES
    )
    hashed = df.withColumns(
        {
            "_word": F.pmod(F.xxhash64(key), F.lit(n_pages * _PAGE_WORDS)),
            "_bit_hash": F.xxhash64(key, F.lit(1)),
        }
    ).withColumn("_bits", F.expr(mask_sql))
    duplicate_filter = as_lookup(
        hashed.select("_word", "_bits")
        .mapInArrow(
            _build_partial_filters,
            "page bigint, word array<smallint>, once array<bigint>, twice array<bigint>",
        )
        .groupBy("page")
        .applyInArrow(_merge_page, "_page bigint, _twice array<bigint>")
    )
    same_page = F.col("_page") == F.expr(f"_word div {_PAGE_WORDS}")
    stored_bits = F.get("_twice", (F.col("_word") % F.size("_twice")).cast("int"))
    seen_twice = stored_bits.bitwiseAND(F.col("_bits")) == F.col("_bits")
    return hashed.join(duplicate_filter, same_page & seen_twice, "left_semi").select(
        df.columns
    )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build both filters for each batch of keys and yield their non-zero words, grouped by page."""
    for batch in batches:
        word_ids, masks = (column.to_numpy() for column in batch.columns)
        word_ids, once, twice = _merge_words(word_ids, masks, np.zeros_like(masks))
        page_ids, starts = np.unique(word_ids // _PAGE_WORDS, return_index=True)
        columns = ((word_ids % _PAGE_WORDS).astype(np.int16), once, twice)
        list_arrays = [
            pa.ListArray.from_arrays(np.append(starts, len(word_ids)), values)
            for values in columns
        ]
        yield pa.record_batch(
            [page_ids, *list_arrays], ["page", "word", "once", "twice"]
        )


def _merge_page(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, _PAGE_WORDS), np.int64)
    for batch in batches:
        columns = (
            batch[name].flatten().to_numpy() for name in ("word", "once", "twice")
        )
        word_ids, batch_once, batch_twice = _merge_words(*columns)
        twice[word_ids] |= batch_twice | _shared_key_bits(once[word_ids], batch_once)
        once[word_ids] |= batch_once
    yield pa.record_batch({"_page": [key[0].as_py()], "_twice": [_fold_page(twice)]})


def _merge_words(
    word_ids: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word id pairwise. A key present in both entries is marked as seen twice."""
    order = np.argsort(word_ids)
    word_ids = word_ids[order]
    once = once[order]
    twice = twice[order]
    while (
        is_odd := (np.arange(len(word_ids)) - np.searchsorted(word_ids, word_ids)) % 2
        == 1
    ).any():
        right = np.flatnonzero(is_odd)
        twice[right - 1] |= twice[right] | _shared_key_bits(
            once[right - 1], once[right]
        )
        once[right - 1] |= once[right]
        word_ids = word_ids[~is_odd]
        once = once[~is_odd]
        twice = twice[~is_odd]
    return word_ids, once, twice


def _shared_key_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the bitwise AND of two words, or zero if any lane is empty, since a key sets a bit in every lane."""
    shared = left & right
    return shared * np.all(
        [(shared >> shift) % (1 << _LANE_BITS) for shift in _LANES], axis=0
    )


def _fold_page(page: np.ndarray) -> np.ndarray:
    """Shrink a page by repeatedly ORing its halves together while the result stays sparse."""
    while len(page) > 1:
        folded = np.bitwise_or(*np.split(page, 2))
        if np.unpackbits(folded.view(np.uint8)).sum() > _MAX_BITS_PER_FOLDED_WORD * len(
            folded
        ):
            break
        page = folded
    return page
