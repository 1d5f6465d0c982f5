"""The abusive sentences in these tests are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosetally.llm.label_model import fit_label_model
from dosetally.llm.queries import document_toxicity
from dosetally.llm.toxicity import score_toxicity, train_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_prose,
    read_table,
    write_corpus,
)


def generate_toxic_text(seed: int, vocabulary: list[str]) -> str:
    return " ".join(
        [
            generate_prose(seed, 40),
            *random.Random(seed).sample(vocabulary, 3),
            generate_prose(-seed, 40),
        ]
    )


def test_accuracies_and_correlations_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    rates = np.where(
        y_true[:, None],
        [0.8, 0.6, 0.7, 0.5, 0.4, 0.5],
        [0.02, 0.05, 0.1, 0.01, 0.03, 0.2],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies() == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert (
        model.parents[6] == 5
        and model.correlations()[5, 6] > 100 * model.correlations()[0, 1]
    )
    # Two highly correlated labeling functions must not outweigh the rest.
    assert model.posterior(np.array([[0, 0, 0, 0, 0, 1, 1]]))[0] < 0.05
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes.sum(axis=1) >= 3) == y_true) + 0.03
    )


def test_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = (
        document_toxicity(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    true_positives = (rows.toxic & rows.predicted).sum()
    assert (
        true_positives / rows.predicted.sum() > 0.97
        and true_positives / rows.toxic.sum() > 0.88
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    slurs = [f"grumbo{suffix}" for suffix in "abcdefghij"]
    docs = [
        {
            "doc_id": i,
            "text": (
                generate_toxic_text(i, slurs) if i % 4 == 0 else generate_prose(i, 80)
            ),
        }
        for i in range(200)
    ]
    held_out_ids = {i for i in range(200) if zlib.crc32(b"%d" % i) % 5 == 0}

    def compute_scores(flip: bool) -> list:
        labels = [
            {"doc_id": i, "toxic": int((i % 4 == 0) != (flip and i in held_out_ids))}
            for i in range(200)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("toxic"),
            documents=docs[:: -1 if flip else 1],
            labels=labels,
        )
        return document_toxicity(spark, data_dir).collect()

    baseline = compute_scores(False)
    assert_same_rows(compute_scores(True), baseline)
    assert all(
        row.held_out == (row.doc_id in held_out_ids)
        and row.predicted == (row.doc_id % 4 == 0)
        for row in baseline
    )


def test_weakly_supervised_classifier_generalizes_beyond_lexicons_and_scores_full_text(
    spark,
):
    insults = ["idiot", "moron", "pathetic", "worthless", "bullshit", "bastard"]
    corpus = [
        (
            generate_toxic_text(i, insults) + " snarfle"
            if i % 4 == 0
            else generate_prose(i, 80)
        )
        for i in range(400)
    ]
    model = train_toxicity(documents(spark, corpus))
    clean_text = generate_prose("new", 80)
    long_text = generate_prose("long", 30_000)
    texts = [
        clean_text,
        f"{clean_text} snarfle",
        long_text,
        f"{long_text} You pathetic, worthless “IDIOT”!",
        None,
        "",
    ]
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")
    assert [score >= 0.5 for score in scores] == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert scores[1] > scores[0] and scores[4] == scores[5]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign_text = generate_prose("innocent", 300)
    texts = [
        replace_random_words(f"{benign_text} idiot moron scum", seed, 1)
        for seed in range(40)
    ] + [generate_prose(seed, 300) for seed in range(200)]
    docs_df = documents(spark, texts)
    model = train_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 40) AS toxic")
    )
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, [benign_text, texts[0]]), model), "score"
    )
    assert scores[0] < 0.5 < scores[1]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_row_gets_a_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = document_toxicity(spark, data_dir)
    is_valid = (
        F.col("score").between(0, 1)
        & F.col("held_out").isNotNull()
        & F.col("predicted").isin(0, 1)
    )
    assert_same_rows(
        result_df.select("doc_id", is_valid),
        [(doc["doc_id"], True) for doc in read_table(data_dir, "documents")],
    )


def test_typographic_and_ascii_apostrophes_score_equally(spark):
    ascii_texts = ["I'll hurt you.", "You're such a fool."]
    docs_df = documents(
        spark, [*ascii_texts, *(text.replace("'", "’") for text in ascii_texts)]
    )
    scores = collect_by_doc_id(
        score_toxicity(docs_df, train_toxicity(docs_df.limit(0))), "score"
    )
    assert scores[:2] == scores[2:] and scores[0] >= 0.5
