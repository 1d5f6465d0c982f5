"""Vectorized word tokenization and n-grams for a batch of texts, using NumPy to avoid per-word Python objects."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(characters: str, non_ascii: bool = False) -> bytes:
    """Build a byte lookup table that matches the given ASCII characters and, optionally, all non-ASCII bytes."""
    return bytes(
        chr(byte) in characters if byte < 128 else non_ascii for byte in range(256)
    )


NOT_SPACE = bytes(not is_space for is_space in byte_class(WHITE_SPACE))
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, non_ascii=True)
UTF8_CONTINUATION = bytes(byte & 0xC0 == 0x80 for byte in range(256))


class Words:
    """A tokenized batch of texts. Words are maximal runs of ``word_bytes``, indexed across the whole batch.

    ``data`` holds the concatenated, newline-terminated texts, starting at the offsets ``text_starts``. Word ``i`` is
    ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has ``counts[t]`` words, starting at
    word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        suffix_args = [pa.scalar(part, pa.large_string()) for part in ("", "\n")]
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), *suffix_args
        )
        self.text_starts = offsets(pc.binary_length(terminated_texts).to_numpy())
        self.data = terminated_texts.buffers()[2][: self.text_starts[-1]].to_pybytes()
        self._edges = np.flatnonzero(np.diff(self.marked(word_bytes), prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes = None

    def __len__(self) -> int:
        return len(self.starts)

    def marked(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match ``byte_table``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        return self._hashes

    def window_starts(self, width: int, short_texts: bool = False) -> np.ndarray:
        """Return the starting word index of every sliding window of ``width`` words within a text.

        With ``short_texts``, a text with at least one but fewer than ``width`` words counts as one window.
        """
        min_words = np.minimum(self.counts, width)[self.owner] if short_texts else width
        return np.flatnonzero(self._words_left() >= min_words)

    def windows(
        self, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`window_starts` and a 64-bit hash of each window."""
        padded = np.append(self.hashes(), np.zeros(width, np.uint64))
        words_left = self._words_left()
        hashes = np.zeros(len(self), np.uint64)
        for offset in range(width):
            shifted_hashes = padded[offset : offset + len(self)]
            hashes *= _ODD_MULTIPLIER
            hashes += (
                shifted_hashes * (words_left > offset)
                if short_texts
                else shifted_hashes
            )
        start_indices = self.window_starts(width, short_texts)
        return start_indices, mix(hashes[start_indices])

    def pieces(self, bounds: np.ndarray) -> pa.Array:
        """Slice ``data`` into strings between consecutive offsets in ``bounds``, which must be ascending."""
        bounds = bounds if len(bounds) else np.zeros(1, np.int64)
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        return self.pieces(self._edges).take(2 * indices)

    def phrases(self, start_indices: np.ndarray, width: int) -> pa.Array:
        """Return the windows starting at the given word indices as space-separated strings."""
        widths = np.minimum(
            self.first[1:][self.owner[start_indices]] - start_indices, width
        )
        window_ids, positions = expand_groups(widths)
        lists = pa.LargeListArray.from_arrays(
            offsets(widths), self.strings(start_indices[window_ids] + positions)
        )
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))

    def covered(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return a boolean mask of the words covered by the windows starting at the given word indices."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + widths, minlength=size)
            )[:-1]
            > 0
        )

    def _words_left(self) -> np.ndarray:
        return self.first[1:][self.owner] - np.arange(len(self))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - offsets(sizes)[group_ids]


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated pairs from two arrays of small non-negative integers."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between consecutive offsets in ``bounds``, which must be ascending."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def lists_by_owner(values, group_ids: np.ndarray, num_groups: int) -> pa.ListArray:
    """Collect ``values`` into one list per group. The input must be sorted by ``group_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)), values
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    num_chunks = (ends - starts + 7) >> 3
    span_ids, chunk_indices = expand_groups(num_chunks)
    chunk_starts = starts[span_ids] + 8 * chunk_indices
    bytes_left = ends[span_ids] - chunk_starts
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    values = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return np.add.reduceat(
        mix(values + bytes_left.astype(np.uint64) * _ODD_MULTIPLIER),
        offsets(num_chunks)[:-1],
    )
