"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, "LSH Forest", 2005).

In each tree, a text is a leaf labelled with a string of MinHash symbols. The sorted labels represent that tree's
prefix trie, with the leaves under each node contiguous. Two texts with Jaccard similarity ``s`` share a prefix of
``d`` symbols with probability ``s ** d``, so a shorter prefix increases recall at the cost of more candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.llm.frames import map_texts, make_struct_array
from dosetally.llm.shingles import shingle_words
from dosetally.llm.words import hash_spans, mix

_SYMBOL_BYTES = 2
_SPARSE_LEAVES = 4
# Shorter prefixes would cause random collisions between unrelated texts in a large corpus.
_MIN_FREE_PREFIX = 4


@dataclass(frozen=True)
class LshForest:
    """An LSH forest configured by its number of trees, symbols per label and words per shingle."""

    trees: int = 32
    depth: int = 8
    shingle_words: int = 5

    def signatures(self) -> Column:
        """Compute ``labels`` for all trees and a 128-bit ``fingerprint`` of the shingle set from ``text``.

        ``labels`` is null for a text with no words.
        """
        return map_texts(lambda: self._sign, "fingerprint binary, labels binary")

    def recall(self, similarity: float, prefix_len: int) -> float:
        """Return the probability that two texts of this similarity share a prefix of this length in some tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def matches(
        self, leaves: DataFrame, similarity: float, target_recall: float
    ) -> DataFrame:
        """Assign ``(leaf, labels)`` rows to candidate buckets (trie nodes), returning ``(node, leaf)`` rows.

        Each leaf starts with its full label. The prefix is shortened one symbol at a time, regardless of bucket
        size, until a pair at the ``similarity`` threshold shares a bucket with probability ``target_recall``.
        In sparse parts of the trie, it is shortened further as long as that adds only a few candidates, which
        raises recall for all texts outside dense clusters.

        The sort range-partitions the tries evenly, which spreads a skewed bucket across several tasks.
        """
        if not 0 < similarity <= 1 or self.recall(similarity, 1) < target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {target_recall} at similarity {similarity}."
            )
        label_bytes = self.depth * _SYMBOL_BYTES
        # Prepend the tree index to form a single sort key, which Spark compares mostly by its first eight bytes.
        paths = (
            F.concat(
                F.lit(tree.to_bytes(_SYMBOL_BYTES)),
                F.substring("labels", tree * label_bytes + 1, label_bytes),
            )
            for tree in range(self.trees)
        )
        tries = leaves.select(F.explode(F.array(*paths)).alias("path"), "leaf").orderBy(
            "path", "leaf"
        )
        return tries.mapInArrow(
            partial(self._climb, similarity, target_recall), "node bigint, leaf bigint"
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        words = shingle_words(texts)
        shingle_starts, hashes = words.windows(self.shingle_words, short_texts=True)
        nonempty_idx, offsets = np.unique(
            words.owner[shingle_starts], return_index=True
        )
        values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = mix(np.arange(1, self.trees * self.depth + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        fingerprints = [bytes(16)] * len(texts)
        labels = [None] * len(texts)
        for i, shingles, symbols in zip(
            nonempty_idx, np.split(hashes, offsets[1:]), mix(minhashes.T).astype("<u2")
        ):
            sorted_hashes = np.sort(shingles)
            fingerprints[i] = xxhash.xxh3_128_digest(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
            labels[i] = symbols.tobytes()
        return make_struct_array(
            fingerprint=pa.array(fingerprints, pa.binary()),
            labels=pa.array(labels, pa.binary()),
        )

    def _climb(
        self, similarity: float, target_recall: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign leaves to buckets within each batch, a contiguous range of the sorted tries.

        The first and last nodes may extend beyond the batch, so their sizes are treated as unbounded.
        """
        for batch in batches:
            paths = b"".join(batch["path"].to_numpy(zero_copy_only=False))
            symbols = np.frombuffer(paths, "<u2").reshape(len(batch), 1 + self.depth)
            common_prefix_lens = (
                np.logical_and.accumulate(symbols[1:] == symbols[:-1], axis=1).sum(
                    axis=1
                )
                - 1
            )

            prefix_lens = np.full(len(batch), self.depth)
            node_sizes = _node_sizes(common_prefix_lens, self.depth)
            for depth in range(self.depth - 1, 0, -1):
                sizes = _node_sizes(common_prefix_lens, depth)
                is_sparse = (sizes <= _SPARSE_LEAVES) & (depth >= _MIN_FREE_PREFIX)
                should_shorten = is_sparse | (
                    self.recall(similarity, depth + 1) < target_recall
                )
                prefix_lens[should_shorten], node_sizes[should_shorten] = (
                    depth,
                    sizes[should_shorten],
                )

            matched = np.flatnonzero(node_sizes > 1)
            starts = matched * (1 + self.depth) * _SYMBOL_BYTES
            nodes = hash_spans(
                paths, starts, starts + (1 + prefix_lens[matched]) * _SYMBOL_BYTES
            )
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "leaf": batch["leaf"].take(matched)}
            )


def _node_sizes(common_prefix_lens: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted leaf's node size at ``depth``, given the common prefix lengths of adjacent leaves."""
    node_ids = np.append(0, np.cumsum(common_prefix_lens < depth))
    sizes = np.bincount(node_ids).astype(float)
    sizes[[0, -1]] = np.inf
    return sizes[node_ids]
