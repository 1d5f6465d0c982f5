"""Exact token counts with bounded tokenizer memory, regardless of document length.

Long texts are encoded in overlapping chunks. A chunk boundary changes the tokens near it, but adjacent encodings
realign, and are spliced at a token that appears in both at the same offsets.

Such a splice point is stable. A token sequence is the byte-pair encoding (BPE) of its text if and only if every
adjacent pair is the BPE of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). After
splicing at a shared token, every adjacent pair comes from a single valid encoding. With a regex pre-tokenizer,
the token must also start a word in both encodings, so that the word boundaries align too.
"""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dosetally.llm.frames import map_texts, make_struct_array, with_struct_fields

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Never splice this close to a chunk boundary, which may have split a special token or a combining sequence.
_MARGIN_CHARS = 32
_ID, _START, _END, _OPENS_WORD = range(4)


class SentencePieceEncoder:
    """A SentencePiece BPE tokenizer, loaded from the bytes of its ``.model`` file."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)

    def count(self, text: str) -> int:
        return len(self._processor.encode_as_numpy(text))

    def tokens(self, text: str) -> np.ndarray:
        """Return one row per token: id, start and end code point offsets, and whether it can be a splice point."""
        encoding = self._processor.encode_as_offset_mapping(text)
        return _build_token_table(
            encoding["ids"], encoding["offsets"], np.ones(len(encoding["ids"]), bool)
        )


class PatternEncoder:
    """A BPE tokenizer with a regex pre-tokenizer, loaded from the bytes of its ``.json`` file."""

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def tokens(self, text: str) -> np.ndarray:
        """Return one row per token: id, start and end code point offsets, and whether it starts a word."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return _build_token_table(
            encoding.ids, encoding.offsets, np.diff(encoding.word_ids, prepend=-1) != 0
        )


Encoder = SentencePieceEncoder | PatternEncoder
ENCODERS = {".model": SentencePieceEncoder, ".json": PatternEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns. Token counts match encoding the full text in one call.

    No special tokens, truncation or padding are applied. ``tokenizer_file`` is resolved against ``tokenizer_dir``
    (default: the ``TOKENIZER_DIR`` environment variable), read once and broadcast to the executors.
    Both counts are 0 for null or empty text. Rows are counted independently, regardless of id, without a shuffle.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(ENCODERS)}: {path}"
        )
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk.")
    encoder_cls = ENCODERS[path.suffix]
    model_bc = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def make_batch_counter() -> Callable[[pa.Array], pa.Array]:
        count = partial(
            count_in_chunks,
            encoder_cls(model_bc.value),
            chunk_chars=chunk_chars,
            overlap_chars=overlap_chars,
        )
        return lambda texts: make_struct_array(
            n_bytes=pc.binary_length(texts),
            n_tokens=[count(text.as_py()) for text in texts],
        )

    return with_struct_fields(
        docs, map_texts(make_batch_counter, "n_bytes bigint, n_tokens bigint")
    )


def count_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> int:
    """Count tokens in ``text``, retrying with larger chunks if two fail to align at the maximum overlap."""
    while len(text) > chunk_chars:
        if (
            count := _count_tokens_chunked(encoder, text, chunk_chars, overlap_chars)
        ) is not None:
            return count
        chunk_chars *= 4
    return encoder.count(text)


def _count_tokens_chunked(
    encoder: Encoder, text: str, chunk_chars: int, min_overlap: int
) -> int | None:
    """Count tokens at a fixed chunk size, or return ``None`` if two chunks cannot be spliced.

    ``left`` holds only the tokens since the last splice, so splice points never move backwards.
    """
    count = 0
    left = encoder.tokens(text[:chunk_chars])
    for boundary in range(chunk_chars, len(text), chunk_chars):
        overlap, splice = min_overlap, None
        while splice is None:
            if overlap > chunk_chars:
                return None
            right = encoder.tokens(text[boundary - overlap : boundary + chunk_chars])
            right[:, [_START, _END]] += boundary - overlap
            splice = _find_splice_token(
                left,
                right,
                boundary - overlap + _MARGIN_CHARS,
                boundary - _MARGIN_CHARS,
            )
            overlap = 2 * overlap + 1
        count = count + splice[0]
        left = right[splice[1] :]
    return count + len(left)


def _find_splice_token(
    left: np.ndarray, right: np.ndarray, start: int, end: int
) -> tuple[int, int] | None:
    """Return the left and right indices of the middle shared token between ``start`` and ``end``, if any."""

    def index_candidates(tokens: np.ndarray) -> dict[tuple, int]:
        starts, ends = tokens[:, _START], tokens[:, _END]
        starts_new_span = (starts < ends) & (starts >= np.append(0, ends)[:-1])
        indices = np.flatnonzero(
            starts_new_span
            & (starts >= start)
            & (ends <= end)
            & (tokens[:, _OPENS_WORD] == 1)
        )
        return dict(zip(map(tuple, tokens[indices].tolist()), indices.tolist()))

    right_index = index_candidates(right)
    shared = [
        (i, right_index[token])
        for token, i in index_candidates(left).items()
        if token in right_index
    ]
    return shared[len(shared) // 2] if shared else None


def _build_token_table(
    ids: list[int], spans: list[tuple[int, int]], is_word_start: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.array(ids, np.int64),
            np.array(spans, np.int64).reshape(-1, 2),
            is_word_start,
        ]
    )
