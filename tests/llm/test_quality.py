"""Tests for quality filtering. The menus, notices and low-quality texts are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosetally.llm.line_crf import LineCrf
from dosetally.llm.quality import (
    DEFAULT_LINE_MODEL,
    drop_low_quality,
    evaluate_quality,
    train_line_model,
)
from dosetally.llm.queries import document_quality
from dosetally.sources.tables import load_tables
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, physical_plan
from tests.llm.corpus import collect_by_doc_id, documents, generate_prose

MENU = "Home | News | Sport | Weather | Sign in\n>> 1 2 3 4 5 >>\n© 2020 Example Ltd. All rights reserved"


def path_scores(model: LineCrf, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: np.array(path) @ features @ model.weights
        + sum(model.transitions[step] for step in pairwise(path))
        for path in product([0, 1], repeat=len(features))
    }


def test_quality_metrics_match_sql(spark, corpus_dir):
    result = document_quality(spark, corpus_dir)
    assert_matches_sql(
        result.drop("kept", "content_share"),
        corpus_dir,
        sql_statements()["quality_measures"],
    )
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5)
        for row in result.collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_partition_function_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    scores_by_doc = [
        path_scores(model, lines)
        for lines in (features[:7], features[7:8], features[8:])
    ]
    best_labels = [
        label for scores in scores_by_doc for label in max(scores, key=scores.get)
    ]
    assert model.decode(features, np.array([0, 7, 7, 8, 12])).tolist() == best_labels
    assert model.expectations(features[:7, None])[0] == pytest.approx(
        np.logaddexp.reduce(list(scores_by_doc[0].values()))
    )


def test_fitted_crf_outperforms_per_line_baseline_on_noisy_features():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(8_000) < 0.05) % 2 == 1
    features = np.column_stack([np.ones(8_000), labels + rng.normal(size=8_000)])
    model = LineCrf(np.zeros(2), np.zeros((2, 2))).refit(
        features[:4_000], labels[:4_000]
    )
    assert np.mean((features[4_000:, 1] > 0.5) == labels[4_000:]) < 0.72
    assert (
        np.mean(model.decode(features[4_000:], np.array([0, 4_000])) == labels[4_000:])
        > 0.83
    )


def test_filters_by_content_share_and_classifies_short_lines_by_context(spark):
    article = f"{generate_prose(1, 50)}\nPart 2\n\n{generate_prose(2, 50)}"
    docs = documents(
        spark, [f"{MENU}\n{article}", f"{MENU}\n{generate_prose(3, 8)}", article, None]
    )
    scored = evaluate_quality(docs, DEFAULT_LINE_MODEL)
    assert collect_by_doc_id(scored, "boilerplate_lines") == [
        [0, 1, 2],
        [0, 1, 2],
        [],
        [],
    ]
    assert collect_by_doc_id(scored, "base_failed") == [False, False, False, True]
    assert collect_by_doc_id(scored, "kept") == [True, False, True, False]
    filtered = drop_low_quality(docs, DEFAULT_LINE_MODEL)
    assert physical_plan(filtered).count("ArrowEvalPython") == 1 and collect_by_doc_id(
        filtered, "text"
    ) == [f"{MENU}\n{article}", article]


def test_base_rule_thresholds_at_boundary_values(spark):
    repeated = "a b c d e x a b c d e "
    texts = [
        generate_prose(1, 9),
        generate_prose(1, 10),
        repeated + generate_prose(1, 38),
        repeated + generate_prose(1, 39),
    ]
    assert collect_by_doc_id(
        evaluate_quality(documents(spark, texts), DEFAULT_LINE_MODEL), "base_failed"
    ) == [True, False, True, False]


def test_predictions_match_labels_on_held_out_documents(spark, large_dir):
    docs, labels = load_tables(spark, large_dir, "documents", "labels")
    is_held_out = F.col("doc_id") % 2 == 0
    model = train_line_model(
        docs, labels.filter(~is_held_out), max_documents=1_000, max_lines=8_000
    )
    assert not np.allclose(model.weights, DEFAULT_LINE_MODEL.weights)
    scored = evaluate_quality(
        docs.join(labels.filter(is_held_out), "doc_id"), model
    ).filter("NOT base_failed")
    pass_rates = dict(
        scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02
    docs_with_menus = documents(
        spark, [f"{MENU}\n{generate_prose(1, 50, per_line=50)}\n{MENU}"]
    )
    assert collect_by_doc_id(
        evaluate_quality(docs_with_menus, model), "boilerplate_lines"
    ) == [[0, 1, 2, 4, 5, 6]]
