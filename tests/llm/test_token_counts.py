import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dosetally.llm.queries import TOKENIZER_FILE, document_tokens
from dosetally.llm.token_counts import (
    ENCODERS,
    SentencePieceEncoder,
    count_in_chunks,
    count_tokens,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_table,
)

FRAGMENTS = [
    "a",
    "ab",
    " ",
    "  ",
    "\n",
    "'ll",
    "'",
    "é",
    "é",
    "🦩",
    "漢字",
    "123",
    "=",
    "The",
]
FRAGMENTS += ["▁", "<s>", "<|endoftext|>"]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


class SpyEncoder(SentencePieceEncoder):
    """Encoder that records the length of every input text."""

    def __init__(self):
        super().__init__(tokenizer_path(TOKENIZER_FILE).read_bytes())
        self.lengths = []

    def count(self, text):
        self.lengths.append(len(text))
        return super().count(text)

    def tokens(self, text):
        self.lengths.append(len(text))
        return super().tokens(text)


def test_token_counts_match_unchunked_encoding(spark, corpus_dir):
    processor = SentencePieceProcessor(model_file=str(tokenizer_path(TOKENIZER_FILE)))
    expected = []
    for doc in read_table(corpus_dir, "documents"):
        token_count = len(processor.encode(text := doc["text"] or ""))
        expected.append(
            (doc["doc_id"], len(text.encode()), token_count, token_count > 4096)
        )
    assert_same_rows(document_tokens(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_count_is_exact_for_any_chunk_boundary(name):
    path = tokenizer_path(name)
    rng = random.Random(name)
    encoder = ENCODERS[path.suffix](path.read_bytes())
    for _ in range(120):
        fragments = rng.sample(FRAGMENTS, rng.randint(1, 8))
        text = "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 3, 70])
            for _ in range(rng.randrange(90))
        )
        assert count_in_chunks(
            encoder, text, rng.randint(100, 400), rng.randint(1, 99)
        ) == encoder.count(text), text


def test_long_text_is_encoded_in_bounded_chunks():
    encoder = SpyEncoder()
    text = generate_prose(1, 5_000) + "漢字かな" * 2_000
    count = count_in_chunks(encoder, text, 1_000, 100)
    assert max(encoder.lengths) == 1_100 and count == encoder.count(text)


def test_overlap_widens_only_where_alignment_fails():
    encoder = SpyEncoder()
    text = generate_prose(1, 200)[:797] + "=" * 400 + generate_prose(2, 500)
    count = count_in_chunks(encoder, text, 1_000, 100)
    assert encoder.lengths[:5] == [
        1_000,
        1_100,
        1_201,
        1_403,
        1_100,
    ] and count == encoder.count(text)


def test_supports_hugging_face_tokenizer_files(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(3, 2_000)]
    path = tokenizer_path("byte_bpe_50k.json")
    counts_df = count_tokens(
        documents(spark, texts), path.name, str(path.parent), chunk_chars=2_000
    )
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == list(map(len, encodings))
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(counts_df, "ranks.txt")
