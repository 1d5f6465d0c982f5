from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from dosetally.llm import decontamination
from dosetally.llm.decontamination import decontaminate, find_contamination
from dosetally.llm.queries import benchmark_overlap
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm.corpus import collect_by_doc_id, documents

ITEMS = {10: "One two three four", 9: "three four five", 2: "É!", 3: None}
TEXTS = ["🦩 ONE,two;three\nfour five. Rest", "one two", "three four", "é É", None, ""]
TEXTS += ["two three four or two three four"]


@pytest.fixture
def tables(spark):
    return documents(spark, TEXTS, partitions=1), documents(spark, ITEMS).toDF(
        "item_id", "text"
    )


def test_benchmark_overlap_matches_sql_without_shuffle(spark, corpus_dir):
    result = benchmark_overlap(spark, corpus_dir)
    assert "Exchange" not in physical_plan(result)
    assert_matches_sql(result, corpus_dir, sql_statements()["benchmark_overlap"])


@pytest.mark.parametrize("max_index_bytes", [10**6, 200])
def test_merges_overlapping_ngrams_within_document_boundaries(tables, max_index_bytes):
    result = find_contamination(
        *tables, window_words=3, max_index_bytes=max_index_bytes
    )
    expected = [
        (0, 7, 5, ["10", "9"], [(1, 5, 2, 25)]),
        (1, 2, 0, [], []),
        (2, 2, 0, [], []),
        (3, 2, 1, ["2"], [(1, 1, 2, 3)]),
        (4, 0, 0, [], []),
        (5, 0, 0, [], []),
        (6, 7, 6, ["10"], [(0, 3, 0, 14), (4, 3, 18, 32)]),
    ]
    assert_same_rows(result.drop("text"), expected)


def test_removes_spans_or_documents_and_preserves_clean_rows(tables):
    spans_removed = decontaminate(*tables, remove="spans", window_words=3)
    assert collect_by_doc_id(spans_removed, "text") == [
        "🦩 . Rest",
        "one two",
        "three four",
        "é ",
        None,
        "",
        " or ",
    ]
    assert_same_rows(
        decontaminate(*tables, window_words=3),
        [(doc_id, TEXTS[doc_id]) for doc_id in (1, 2, 4, 5)],
    )
    with pytest.raises(ValueError, match="'documents' or 'spans'"):
        decontaminate(*tables, remove="lines")


def test_hash_collisions_do_not_count_as_matches(spark):
    ngrams = spark.createDataFrame(
        pa.table({"item_id": ["1", "2"], "phrase": ["a b", "c d"]})
    )
    texts = pa.array(["x c d y", "b a"])
    null_spans = pa.nulls(
        2, pa.list_(pa.struct({"first_word": "int64", "n_words": "int64"}))
    )
    with patch(
        "dosetally.llm.words.mix", lambda values: np.zeros(len(values), np.uint64)
    ):
        result = decontamination._scan(
            decontamination._build_index(ngrams), texts, null_spans, pa.nulls(2)
        )
    assert [(row["n_hit"], row["item_ids"]) for row in result.to_pylist()] == [
        (2, ["2"]),
        (0, []),
    ]
