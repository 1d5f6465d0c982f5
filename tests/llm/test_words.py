import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetally.llm.fitting import minimise
from dosetally.llm.words import Words

TEXTS = st.lists(st.text("ab é🦩\0\n\t\x1c", max_size=40), min_size=1, max_size=6)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngrams_match_whitespace_split_and_share_hash_only_if_equal(
    texts, width, include_short_texts
):
    expected = []
    for text_index, text in enumerate(texts):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        ngram_count = max(len(tokens) - width + 1, include_short_texts and bool(tokens))
        expected += [
            (text_index, " ".join(tokens[i : i + width])) for i in range(ngram_count)
        ]

    words = Words(pa.array(["not in the slice", *texts]).slice(1))
    start_indices, hashes = words.windows(width, include_short_texts)
    phrases = words.phrases(start_indices, width).to_pylist()
    assert list(zip(words.owner[start_indices], phrases)) == expected
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


def test_polynomial_hash_collision_inputs_get_distinct_hashes():
    thue_morse = [i.bit_count() % 2 for i in range(1 << 14)]
    texts = ["".join(letters[bit] for bit in thue_morse) for letters in ("ab", "ba")]
    assert len(set(Words(pa.array(texts)).hashes())) == 2


def test_minimise_solves_ill_conditioned_quadratic():
    scales = np.logspace(0, 4, 12)
    optimum = np.arange(12.0)
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(12),
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-2)
