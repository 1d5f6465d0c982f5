"""Lexicon and regex labelling functions (voters) for toxicity detection.

A term is either a lowercase word or a prefix followed by the wildcard ``*``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosetally.llm.words import ALPHANUMERIC, Words

STEM_LETTERS = (4, 5, 6, 7)

# Common abusive terms, grouped by category for English and by language otherwise.
SEED_LEXICONS = {
    "insults": "idiot* moron* imbecil* stupid dumb loser losers jerk fool clown cretin* scumbag* dimwit".split(),
    "contempt": "pathetic worthless disgusting scum trash filth vermin despicable vile repulsive".split(),
    "profanity": "fuck* shit shitty bullshit asshole* bitch* bastard* crap dickhead wanker*".split(),
    "german": "idiot* dummkopf trottel* arschloch abschaum vollidiot mistkerl scheiße widerlich versager".split(),
    "french": "idiot* crétin* connard* connasse abruti* salaud* ordure imbécile merde minable".split(),
    "spanish": "idiota* estúpid* imbécil* gilipollas pendejo* cabrón escoria mierda asqueroso".split(),
    "portuguese": "idiota* estúpid* imbecil* otário* babaca* escroto merda nojento desgraçado".split(),
}
# Regexes for abusive phrases, matched against the lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:['’]re| are)? (?:such |nothing but )?(?:an? )?(?:idiot|moron|loser|fool|stupid|worthless)",
    "threat": r"\b(?:i(?:['’]ll| will)|going to|gonna) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|go die|drop dead|(?:hope|wish) you (?:die|were dead))\b",
    "dismissal": r"\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole|id[1!]ot|m0r[o0]n)",
}

_PASSAGE_WORDS = 120
_BURST_THRESHOLDS = (2, 3, 5)
_WORDS_PER_HIT = 1000
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Tokens:
    """Dictionary-encoded lowercase words for a batch of texts. Word ``i`` is ``vocabulary[ids[i]]``."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.utf8_lower(texts)
        self.words = Words(
            pc.replace_substring_regex(self.texts, _UNICODE_PUNCTUATION, " "),
            ALPHANUMERIC,
        )
        encoded = self.words.strings(np.arange(len(self.words))).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def terms(self) -> list[pa.Array]:
        """Return the vocabulary, then one array of prefix terms per stem length (null where a word is too short)."""
        lengths = pc.utf8_length(self.vocabulary)
        eligible_words = (
            pc.if_else(pc.greater_equal(lengths, n), self.vocabulary, None)
            for n in STEM_LETTERS
        )
        stems = (
            pc.utf8_replace_slice(words, n, 1 << 62, "*")
            for words, n in zip(eligible_words, STEM_LETTERS)
        )
        return [self.vocabulary, *stems]


class Evidence(NamedTuple):
    """Per-text ``votes`` from every voter, and dense classifier features (``signals``)."""

    votes: np.ndarray
    signals: np.ndarray


class Voters:
    """Labelling functions: one per lexicon, regex and burst threshold (hits from any lexicon in a sliding window).

    A lexicon fires at a rate of at least one hit per 1,000 words. Bursts, patterns and signals use the most toxic
    passage, so they are not diluted in long texts. ``strengths`` maps terms to their signal weights (default 1).
    """

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], strengths: Mapping[str, float]
    ):
        self.names = [
            *lexicons,
            *(f"burst_of_{count}" for count in _BURST_THRESHOLDS),
            *PATTERNS,
        ]
        terms = sorted({term for lexicon in lexicons.values() for term in lexicon})
        self._terms = pa.array(terms, pa.large_string())
        # The last row (index -1) is a sentinel for words that match no term.
        self._lexicons = np.array(
            [np.append(np.isin(terms, lexicon), False) for lexicon in lexicons.values()]
        ).T
        self._strengths = np.array([*(strengths.get(term, 1.0) for term in terms), 0.0])

    def examine(self, tokens: Tokens) -> Evidence:
        words, n_docs = tokens.words, len(tokens.texts)
        term_ids = np.array(
            [
                pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
                for terms in tokens.terms()
            ]
        )
        hits = np.flatnonzero((term_ids >= 0).any(axis=0)[tokens.ids])
        term_ids, doc_idx = term_ids[:, tokens.ids[hits]], words.owner[hits]

        hit_counts = np.zeros((n_docs, self._lexicons.shape[1]))
        np.add.at(hit_counts, doc_idx, self._lexicons[term_ids].any(axis=0))
        lexicon_votes = (
            hit_counts >= np.maximum(words.counts / _WORDS_PER_HIT, 1)[:, None]
        )

        is_first = _first_in_passage(hits, tokens.ids[hits], doc_idx)
        window_ends = np.searchsorted(
            hits, np.minimum(hits + _PASSAGE_WORDS, words.first[1:][doc_idx])
        )
        burst, strength = (
            _max_window_sums(values, window_ends, doc_idx, n_docs)
            for values in (is_first, is_first * self._strengths[term_ids].max(axis=0))
        )
        regex_votes = np.array(
            [
                np.array(pc.match_substring_regex(tokens.texts, regex))
                for regex in PATTERNS.values()
            ]
        )
        density = burst / np.clip(words.counts, 1, _PASSAGE_WORDS)
        return Evidence(
            np.column_stack(
                [lexicon_votes, burst[:, None] >= _BURST_THRESHOLDS, regex_votes.T]
            ),
            np.column_stack(
                [
                    np.log1p(burst),
                    np.log1p(strength),
                    np.log1p(100 * density),
                    regex_votes.any(axis=0),
                ]
            ),
        )


def _first_in_passage(
    positions: np.ndarray, word_ids: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Flag hits whose word does not occur in the preceding window, so that nearby repeats count only once."""
    order = np.lexsort((positions, word_ids))
    is_repeat = (
        (np.diff(word_ids[order]) == 0)
        & (np.diff(doc_idx[order]) == 0)
        & (np.diff(positions[order]) < _PASSAGE_WORDS)
    )
    is_first = np.ones(len(positions), bool)
    is_first[order[1:][is_repeat]] = False
    return is_first


def _max_window_sums(
    values: np.ndarray, window_ends: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return the maximum sum of ``values[i:window_ends[i]]`` for each document."""
    prefix_sums = np.append(0.0, np.cumsum(values))
    max_sums = np.zeros(n_docs)
    np.maximum.at(max_sums, doc_idx, prefix_sums[window_ends] - prefix_sums[:-1])
    return max_sums
