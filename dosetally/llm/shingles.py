"""Exact similarity between the word shingles of a bounded block of texts. Shingles are compared as strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosetally.llm.words import Words, distinct_pairs

_MATRIX_CELLS = 1 << 22
_BATCH_SIZE = 1 << 16
_ROUNDING_MARGIN = 1e-6


def shingle_words(texts: pa.Array) -> Words:
    """Tokenise texts for shingling by lower-casing A-Z and splitting on ASCII whitespace."""
    return Words(pc.ascii_lower(texts))


class ShingleSets:
    """Shingle sets for a block of texts, each with at least one word. Methods select texts by boolean mask."""

    def __init__(self, texts: pa.Array, width: int):
        words = shingle_words(texts)
        starts = words.window_starts(width, short_texts=True)
        shingles = [
            words.phrases(starts[i : i + _BATCH_SIZE], width)
            for i in range(0, len(starts), _BATCH_SIZE)
        ]
        shingle_ids = pa.concat_arrays(shingles).dictionary_encode().indices.to_numpy()
        self._shingle, self._text = distinct_pairs(shingle_ids, words.owner[starts])
        self._sizes = np.bincount(self._text, minlength=len(texts))

    def jaccard(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the texts selected by ``rows`` and ``columns``.

        Intersection sizes are the product of two binary incidence matrices, restricted to shingles that can be
        shared and computed in chunks to bound memory use.
        """
        shareable = (
            (self._holders(rows) > 0)
            & (self._holders(columns) > 0)
            & (self._holders(rows | columns) > 1)
        )
        pair_mask = shareable[self._shingle]
        text_ids = self._text[pair_mask]
        shingle_ids = (np.cumsum(shareable) - 1)[self._shingle[pair_mask]]
        intersections = np.zeros((rows.sum(), columns.sum()))
        n_shingles = shareable.sum()
        chunk_size = max(1, _MATRIX_CELLS // len(rows))
        for start in range(0, n_shingles, chunk_size):
            low, high = np.searchsorted(shingle_ids, [start, start + chunk_size])
            incidence = np.zeros(
                (len(rows), min(chunk_size, n_shingles - start)), np.float32
            )
            incidence[text_ids[low:high], shingle_ids[low:high] - start] = 1
            intersections += incidence[rows] @ incidence[columns].T
        return intersections / (
            self._sizes[rows, None] + self._sizes[columns] - intersections
        )

    def near_centre(self, pivots: np.ndarray, threshold: float) -> np.ndarray:
        """Flag texts so close to the centre of ``pivots`` that any pair, in any block, meets the Jaccard ``threshold``.

        The centre is the ``c`` shingles present in a majority of the pivots. Two texts that together miss ``m`` of
        them and have ``e`` extra shingles have an intersection of at least ``c - m`` and a union of at most
        ``c + e``. Each text may use half of the slack that the threshold allows.
        """
        in_centre = 2 * self._holders(pivots) > pivots.sum()
        overlap = np.bincount(self._text, in_centre[self._shingle])
        missing = in_centre.sum() - overlap
        extra = self._sizes - overlap
        return (
            missing + threshold * extra + _ROUNDING_MARGIN
            <= (1 - threshold) * in_centre.sum() / 2
        )

    def _holders(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._shingle, text_mask[self._text])
