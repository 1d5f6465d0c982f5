import pytest
from pyspark.sql import functions as F

from dosetally.llm.line_dedup import dedupe_lines
from dosetally.llm.queries import deduplicated_lines
from dosetally.llm.repeat_filter import find_candidate_duplicates
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import collect_by_doc_id, documents


def test_deduplicated_lines_match_sql(spark, corpus_dir):
    assert_matches_sql(
        deduplicated_lines(spark, corpus_dir),
        corpus_dir,
        sql_statements()["deduplicated_lines"],
    )


def test_normalizes_keys_applies_thresholds_and_keeps_lines_in_first_document(
    spark, without_broadcasts
):
    texts = [
        "abcé\nabcé\nabc",
        "\tABCé \r\nabc\nrare",
        "x\nabcé\n\nabc\nabcé\nrare\nrare",
        "abcÉ",
        "abcé",
        None,
        "",
    ]
    expected = [
        (0, texts[0], 3, 0),
        (1, "abc\nrare", 3, 1),
        (2, "x\n\nabc\nrare\nrare", 7, 2),
        (3, "abcÉ", 1, 0),
        (4, "", 1, 1),
        (5, None, 1, 0),
        (6, "", 1, 0),
    ]
    assert_same_rows(
        dedupe_lines(documents(spark, texts), min_chars=4, min_documents=3), expected
    )


def test_result_is_correct_with_saturated_filters_and_long_documents(spark):
    unique_lines = [
        [f"{doc_id} {line_no}" for line_no in range(50_000)] for doc_id in range(3)
    ]
    texts = ["\nsame\n".join(lines) for lines in unique_lines]
    docs = documents(spark, texts)
    deduped = dedupe_lines(
        docs, min_chars=1, min_documents=2, highest_id_first=True, bits_per_line=0.1
    )
    assert collect_by_doc_id(deduped, "text") == [
        "\n".join(unique_lines[0]),
        "\n".join(unique_lines[1]),
        texts[2],
    ]


@pytest.mark.parametrize("broadcast_limit", [10**8, 0])
def test_candidates_include_all_duplicates_with_few_false_positives(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.dosetally.broadcastLimitBytes", broadcast_limit)
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 100 == 1, row_id % 150_000)
        .otherwise(row_id)
    )
    df = spark.range(0, 300_000, 1, 4).withColumn("key", key)
    is_duplicate = (row_id % 3 == 0) | (row_id % 100 == 1)
    candidate_counts = dict(
        find_candidate_duplicates(df, "key").groupBy(is_duplicate).count().collect()
    )
    assert (
        candidate_counts[True] == df.filter(is_duplicate).count()
        and candidate_counts[False] < 0.01 * 198_000
    )
