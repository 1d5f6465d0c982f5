"""Tests for the corpus pipeline. The low-quality texts and injected duplicates are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from dosetally.sources.tables import load_table
from dosetally.workspace import checkpoint_as_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    replace_random_words,
    generate_prose,
    write_corpus,
)


def stage_results(spark, folder: str) -> dict[str, list]:
    docs = load_table(spark, folder, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = checkpoint_as_table(stage(spark, docs, folder))
        results[name] = docs.collect()
        if stage is not corpus_pipeline.source_mixing:
            assert docs.dtypes == input_dtypes
            assert all(
                row[column] == "extra"
                for row in results[name]
                for column in CLASHING_COLUMNS
            )
    return results


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    footer = generate_prose("footer", 20)
    item = generate_prose("item", 20)
    duplicate = generate_prose("copied", 300)
    texts = dict(enumerate(generate_prose(seed, 200) for seed in range(10)))
    texts |= {
        10: "too short",
        11: "buy now " * 50,
        12: " | ".join(generate_prose(12, 60).split()),
        13: None,
    }
    texts |= {
        doc_id: f"{generate_prose(doc_id, 100)}\n{footer}" for doc_id in range(20, 25)
    }
    texts |= {
        30: duplicate,
        31: duplicate,
        32: replace_random_words(duplicate, 1, 2),
        40: f"{generate_prose(40, 5_000)} {item}",
    }
    docs = [
        {"doc_id": i, "text": text, "source": "ab"[i % 2], "n_chars": len(text or "")}
        for i, text in texts.items()
    ]
    results = stage_results(
        spark,
        write_corpus(
            tmp_path, documents=docs, benchmark=[{"item_id": 1, "text": item}]
        ),
    )

    def get_output_texts(stage: str) -> dict[int, str]:
        assert all(row.n_chars == len(row.text) for row in results[stage])
        return {row.doc_id: row.text for row in results[stage]}

    expected = {doc_id: text for doc_id, text in texts.items() if not 10 <= doc_id < 20}
    assert get_output_texts("quality_rules") == expected
    expected |= {doc_id: generate_prose(doc_id, 100) for doc_id in range(20, 24)}
    assert get_output_texts("line_dedup") == expected
    del expected[31], expected[32]
    assert get_output_texts("near_duplicates") == expected
    del expected[40]
    assert get_output_texts("decontamination") == expected
    assert get_output_texts("source_mixing").keys() <= expected.keys()
    words_by_source = Counter()
    for row in results["source_mixing"]:
        words_by_source[row.source] += len(row.text.split())
    total_words = sum(len(text.split()) for text in expected.values())
    assert dict(words_by_source) == pytest.approx(
        {"a": total_words * 5 / 7, "b": total_words * 2 / 7}, abs=64
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark, awkward_dir):
    results = stage_results(spark, awkward_dir)
    assert (
        len(results["quality_rules"])
        == len(results["line_dedup"])
        > len(results["near_duplicates"])
    )
    assert (
        max(
            Counter(
                row.text for row in results["near_duplicates"] if row.text.strip()
            ).values()
        )
        == 1
    )
    assert results["source_mixing"]


def test_empty_corpus_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
