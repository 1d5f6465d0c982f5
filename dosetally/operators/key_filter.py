"""Bloom filter pruning, to avoid shuffling a whole wide table when only a few rows can match.

A Bloom filter of the keys is broadcast. Rows that it rules out skip the shuffle, and the rest are compared
exactly, so a false positive costs one shuffled row and never changes a result. The filter is a table of
blocks; a key sets one bit in each word of its block. Its size is capped at the broadcast limit, beyond which
additional keys only increase the false positive rate.
"""

import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.operators.joins import broadcast_limit, fits_broadcast
from dosetally.workspace import checkpoint

_KEYS_PER_BLOCK = 32
_BLOCK_BYTES = 128
_WORD_BITS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_bit_hash, {6 * i}) & 63))"
    for i in range(8)
}


class KeyBloomFilter:
    """A Bloom filter built from ``keys``, a materialized table of key columns."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._block_count = min(
            keys.count() // _KEYS_PER_BLOCK + 1, broadcast_limit(keys) // _BLOCK_BYTES
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches. Each output scans ``df`` separately."""
        # Equal values of different types have different hashes.
        if (
            self._block_count < 1
            or df.select(self._keys.columns).dtypes != self._keys.dtypes
        ):
            return df, df.limit(0)
        probed_df = self._addressed(df).join(self._blocks, "_block", "left")
        bit_checks = [
            F.expr(f"(coalesce({word}, 0L) & {bit}) != 0")
            for word, bit in _WORD_BITS.items()
        ]
        might_match = reduce(operator.and_, bit_checks)
        temp_cols = ["_block", "_bit_hash", *_WORD_BITS]
        return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
            ~might_match
        ).drop(*temp_cols)

    @cached_property
    def _blocks(self) -> DataFrame:
        words = [F.bit_or(F.expr(bit)).alias(word) for word, bit in _WORD_BITS.items()]
        # Repartition before aggregating; otherwise every task would shuffle a full-size partial filter.
        return F.broadcast(
            checkpoint(
                self._addressed(self._keys)
                .repartition("_block")
                .groupBy("_block")
                .agg(*words)
            )
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(*self._keys.columns)
        return df.withColumns(
            {
                "_block": F.pmod(key_hash, F.lit(self._block_count)),
                "_bit_hash": F.xxhash64(key_hash),
            }
        )


class BloomFilterJoin:
    """Joins against the materialized table ``other`` that shuffle only candidate rows, or none if it is broadcast."""

    def __init__(self, other: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._filter = (
            None if fits_broadcast(other) else KeyBloomFilter(other.select(self._on))
        )
        # Without a hint, Spark may underestimate a narrow projection of a wide table and broadcast it anyway.
        self._other = other.hint("broadcast" if self._filter is None else "merge")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a match (left semi join)."""
        candidates_df, _ = self._split(df)
        return candidates_df.join(self._other, self._on, "left_semi").select(df.columns)

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have no match (left anti join)."""
        candidates_df, unmatched_df = self._split(df)
        return unmatched_df.unionByName(
            candidates_df.join(self._other, self._on, "left_anti")
        )

    def extend(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to ``other``. Unmatched rows get nulls."""
        candidates_df, unmatched_df = self._split(df)
        return candidates_df.join(self._other, self._on, "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (df, df.limit(0)) if self._filter is None else self._filter.split(df)


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the materialized table ``df`` into candidate duplicates on ``keys`` and rows known to be unique.

    Only a hash of each key is shuffled to find them.
    """
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = checkpoint(
        hashed_df.groupBy("_key_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("_key_hash")
    )
    candidates_df, unique_df = KeyBloomFilter(duplicate_hashes).split(hashed_df)
    return candidates_df.drop("_key_hash"), unique_df.drop("_key_hash")
