"""Fuzzy matching of strings at edit distance 1 without pairwise comparison.

An edit inserts, deletes or substitutes one code point, so two distinct strings are one edit apart if and
only if they share a prefix and a suffix with at most one code point in between. Each string generates all
its (prefix, suffix) signatures, and strings that share a signature are linked.

A signature is stored in the ``frame`` column as a 128-bit Zobrist hash (Zobrist, 1970): the XOR of the
hashes of each code point and its position, indexed from the start in the prefix and from the end in the
suffix. Each hash is computed incrementally from the previous one, so the cost is linear in string length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.workspace import checkpoint_as_table

_SEEDS = (1, 2)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text``, a fixed-width id that keeps rows narrow for long strings."""
    return F.sha2(text, 256)


def single_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return pairs of :func:`text_digest` values that connect all distinct, non-empty strings one edit apart.

    Strings that share a signature are linked to a single hub instead of to each other, which yields the
    same connected components with a linear number of edges.
    """
    signatures = checkpoint_as_table(_edit_signatures(df, F.col(column)))
    hubs = (
        signatures.groupBy("frame")
        .agg(F.min("id").alias("hub"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    return signatures.join(checkpoint_as_table(hubs), "frame").select("id", "hub")


def _edit_signatures(df: DataFrame, text: Column) -> DataFrame:
    """Return ``(id, frame)`` signatures for an edit at each code point, after each one, and before the first."""
    code_points = df.select(
        text_digest(text).alias("id"),
        F.length(text).alias("length"),
        text.alias("text"),
    ).select("id", "length", F.posexplode(F.split("text", "")).alias("at", "point"))
    text_window = Window.partitionBy("id")
    running_window = text_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hashes_at = []
    hashes_after = []
    hashes_before_first = []
    for seed in _SEEDS:
        prefix_term = F.xxhash64(F.lit(seed), "at", "point")
        suffix_term = F.xxhash64(F.lit(seed), F.col("at") - F.col("length"), "point")
        full_suffix_hash = F.bit_xor(suffix_term).over(text_window)
        split_hash = full_suffix_hash.bitwiseXOR(
            F.bit_xor(prefix_term.bitwiseXOR(suffix_term)).over(running_window)
        )
        hashes_at.append(split_hash.bitwiseXOR(prefix_term))
        hashes_after.append(split_hash)
        hashes_before_first.append(full_suffix_hash)
    signatures = F.array(
        F.array(*hashes_at),
        F.array(*hashes_after),
        F.when(F.col("at") == 0, F.array(*hashes_before_first)),
    )
    return (
        code_points.select("id", signatures.alias("frames"))
        .select("id", F.explode("frames").alias("frame"))
        .dropna()
    )
