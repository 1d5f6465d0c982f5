"""Toxicity scoring with weak supervision.

1. Lexicon and regex labelling functions (voters) vote on every document. Built-in lexicons are supplemented with
   lexicons learned from labelled documents.
2. A generative label model estimates the voters' accuracies and correlations from their votes on the full corpus.
3. A linear classifier is trained on the label model's posteriors, never directly on the supplied labels. Its
   features include every word in the text, so it can generalise beyond the lexicons.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.fitting import (
    collect_examples,
    minimise,
    sample_labels,
    sigmoid,
    sample_by_hash,
)
from dosetally.llm.frames import (
    map_texts,
    make_struct_array,
    text_slices,
    sanitize_text,
)
from dosetally.llm.label_model import LabelModel, fit_label_model
from dosetally.llm.toxic_voters import SEED_LEXICONS, Tokens, Voters
from dosetally.llm.words import Words, distinct_pairs, lists_by_owner, mix
from dosetally.operators.joins import checkpoint_measured
from dosetally.operators.ranking import dedupe_by_key

log = logging.getLogger(__name__)

_LEARNED_LEXICONS = 3
_COPY_HASHES = 3
_MIN_TERM_PRECISION = 0.6
_WORD_BUCKETS = 1 << 17
# Prior means for the intercept, followed by the voter signal weights.
_PRIOR_WEIGHTS = np.array([-4.0, 1.0, 1.0, 1.0, 4.0])
_FEATURES_SCHEMA = "votes bigint, signals array<double>, buckets array<int>"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. ``weights`` holds the intercept, then one weight per voter signal and per word hash bucket."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_documents: int = 10_000,
    max_terms: int = 5_000,
    max_features: int = 3_000_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and optional ``labels`` with ``doc_id`` and ``toxic`` columns.

    Up to ``max_documents`` labelled documents are used to learn up to ``max_terms`` lexicon terms and to anchor the
    label model, which is fitted on vote counts from all documents. The classifier is fitted on up to
    ``max_documents`` full texts with at most ``max_features`` word buckets in total. Both samples are hash-based,
    so reruns are deterministic.

    Null labels are ignored, and conflicting labels resolve to toxic. With no labels, only the built-in voters are
    used. With no documents, the classifier keeps its prior weights, which rely on those voters' signals.
    """
    docs = docs.select("doc_id", "text")
    if labels is None:
        labelled = docs.withColumn("label", F.lit(None).cast("boolean"))
    else:
        labelled = docs.join(
            sample_labels(labels, "toxic", max_documents), "doc_id", "left"
        )
    voters = _learn_voters(labelled.filter(F.col("label").isNotNull()), max_terms)

    # Aggregate to one row per vote combination, so at most 2 ** n_voters rows per label are collected.
    vote_mask = map_texts(
        lambda: lambda texts: pa.array(
            _pack_votes(voters.examine(Tokens(texts)).votes)
        ),
        "bigint",
    )
    vote_counts = (
        labelled.select(vote_mask.alias("votes"), F.col("label").cast("double"))
        .groupBy("votes", "label")
        .count()
    )
    vote_counts = vote_counts.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes, known_labels, counts = (column.to_numpy() for column in vote_counts.columns)
    label_model = fit_label_model(
        _unpack_votes(votes, voters),
        _upweight_labelled(counts, ~np.isnan(known_labels)),
        known_labels,
    )
    log.info(
        "Voter accuracies: %s",
        dict(zip(voters.names, label_model.accuracies().round(3).tolist())),
    )

    sample_key = F.xxhash64(sanitize_text()).alias("draw")
    features = map_texts(
        lambda: partial(_extract_features, voters), _FEATURES_SCHEMA
    ).alias("features")
    examples = sample_by_hash(
        docs, sample_key, max_documents, int(counts.sum())
    ).select(sample_key, features)
    sample = collect_examples(
        examples, F.size("features.buckets"), max_documents, max_features
    )
    sample = sample["features"].combine_chunks()
    posterior = label_model.posterior(
        _unpack_votes(sample.field("votes").to_numpy(), voters)
    )
    return ToxicityModel(
        voters, label_model, _fit_classifier(_DesignMatrix(sample), posterior)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of toxicity, in one pass without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. Null or empty text gets the
    intercept-only score, which is low.
    """
    voters = model.voters
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _DesignMatrix(_extract_features(voters, texts)).times(weights_bc.value)
            ).round(12)
        )

    return docs.withColumn("score", map_texts(lambda: score_batch, "double"))


def _learn_voters(labelled: DataFrame, max_terms: int) -> Voters:
    """Build voters, adding lexicons of terms overrepresented in toxic texts after adjusting for multiple testing."""
    texts = labelled.select(sanitize_text().alias("text"), "label")
    # Deduplicate by MinHash, which near-duplicates usually share. Otherwise every rare word in a repeated toxic text
    # would be learned as a toxic term.
    for seed in range(_COPY_HASHES):
        hashed = texts.withColumn(
            "min_hash", map_texts(lambda seed=seed: partial(_min_hash, seed), "bigint")
        )
        texts = dedupe_by_key(hashed, ["min_hash", "label"], ["text"]).drop("min_hash")
    counts = texts.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    ).groupBy("term")
    counts = checkpoint_measured(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ).rows
    n_terms, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()

    strengths = {}
    if total_toxic and total_clean:
        toxic = F.col("toxic")
        clean = F.col("clean")
        base_rate = total_toxic / (total_toxic + total_clean)
        precision = toxic / (toxic + clean)
        log_likelihood_ratio = toxic * F.log(precision / base_rate) + F.zeroifnull(
            clean * F.log((1 - precision) / (1 - base_rate))
        )
        significant_terms = counts.filter(
            (precision > max(_MIN_TERM_PRECISION, base_rate))
            & (log_likelihood_ratio >= 0.75 * math.log(n_terms))
        )
        top_terms = significant_terms.orderBy(
            log_likelihood_ratio.desc(), "term"
        ).limit(max_terms)
        strengths = dict(
            top_terms.select("term", toxic / (toxic + clean + 2)).collect()
        )

    lexicons = dict(SEED_LEXICONS)
    for kind, is_stem in (("words", False), ("stems", True)):
        ranked = [term for term in strengths if term.endswith("*") == is_stem]
        lexicons |= {
            f"learned_{kind}_{i + 1}": ranked[i::_LEARNED_LEXICONS]
            for i in range(_LEARNED_LEXICONS)
        }
    return Voters(lexicons, strengths)


def _min_hash(seed: int, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    starts, hashes = words.windows(5, short_texts=True)
    np.minimum.at(
        min_hashes, words.owner[starts], mix(hashes + np.uint64(seed)).view(np.int64)
    )
    return pa.array(min_hashes)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-term toxic and clean document frequencies for each slice of labelled texts."""
    for chunk in (
        batch.slice(*extent)
        for batch in batches
        for extent in text_slices(batch["text"])
    ):
        tokens, is_toxic = Tokens(chunk["text"]), chunk["label"].to_numpy(
            zero_copy_only=False
        )
        word_ids, doc_idx = distinct_pairs(tokens.ids, tokens.words.owner)
        for terms in map(pc.dictionary_encode, tokens.terms()):
            ids = terms.indices.fill_null(-1).to_numpy()[word_ids]
            term_ids, term_doc_idx = distinct_pairs(ids[ids >= 0], doc_idx[ids >= 0])
            toxic, clean = (
                np.bincount(
                    term_ids[is_toxic[term_doc_idx] == y],
                    minlength=len(terms.dictionary),
                )
                for y in (1, 0)
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary.cast(pa.string()),
                    "toxic": toxic,
                    "clean": clean,
                }
            )


def _pack_votes(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(votes.shape[1]))


def _unpack_votes(packed: np.ndarray, voters: Voters) -> np.ndarray:
    return packed[:, None] >> np.arange(len(voters.names)) & 1


def _upweight_labelled(counts: np.ndarray, is_labelled: np.ndarray) -> np.ndarray:
    """Scale labelled counts to at least the unlabelled total, so they anchor the label model at any corpus size."""
    scale = max(1.0, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1))
    return np.where(is_labelled, scale * counts, counts)


def _extract_features(voters: Voters, texts: pa.Array) -> pa.StructArray:
    tokens = Tokens(texts)
    votes, signals = voters.examine(tokens)
    doc_idx, buckets = distinct_pairs(
        tokens.words.owner, (tokens.words.hashes() % _WORD_BUCKETS).astype(np.int64)
    )
    return make_struct_array(
        votes=_pack_votes(votes),
        signals=pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * signals.shape[1], signals.ravel()
        ),
        buckets=lists_by_owner(buckets, doc_idx, len(texts)),
    )


class _DesignMatrix:
    """Sparse feature matrix for a batch of texts. Each text's hashed bag-of-words vector is L2-normalised."""

    def __init__(self, features: pa.StructArray):
        signals = (
            features.field("signals")
            .flatten()
            .to_numpy()
            .reshape(len(features), len(_PRIOR_WEIGHTS) - 1)
        )
        self._dense = np.column_stack([np.ones(len(features)), signals])
        self._buckets = features.field("buckets").flatten().to_numpy()
        self._sizes = pc.list_value_length(features.field("buckets")).to_numpy()
        self._owner = np.repeat(np.arange(len(features)), self._sizes)
        self._scale = 1 / np.sqrt(np.maximum(self._sizes, 1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, word_weights = np.split(weights, [len(_PRIOR_WEIGHTS)])
        return (
            self._dense @ dense_weights
            + np.bincount(self._owner, word_weights[self._buckets], len(self._sizes))
            * self._scale
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        word_gradient = np.bincount(
            self._buckets,
            np.repeat(residuals * self._scale, self._sizes),
            _WORD_BUCKETS,
        )
        return np.append(residuals @ self._dense, word_gradient)


def _fit_classifier(design: _DesignMatrix, posterior: np.ndarray) -> np.ndarray:
    """Fit logistic regression on soft labels, with a unit-variance Gaussian prior on every weight."""
    prior = np.append(_PRIOR_WEIGHTS, np.zeros(_WORD_BUCKETS))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design.times(weights)
        delta = weights - prior
        cross_entropy = np.logaddexp(0, logits).sum() - posterior @ logits
        return (
            cross_entropy + delta @ delta / 2,
            design.transposed_times(sigmoid(logits) - posterior) + delta,
        )

    return minimise(loss_and_gradient, prior)
