"""Tests for key filters that reduce shuffle volume. All records are synthetic."""

import random

import pytest

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.operators.joins import BROADCAST_LIMIT_SETTING
from dosetally.operators.key_filter import BloomFilterJoin, split_candidate_duplicates
from dosetally.plans.exports.merge import current_doses, merge_exports_into_records
from dosetally.workspace import checkpoint_as_table
from tests.comparison import assert_same_rows, stage_metric_total
from tests.made_up import create_doses_df


@pytest.mark.parametrize(
    ("limit", "key_type"), [(0, "long"), (128, "long"), (4096, "long"), (4096, "int")]
)
def test_bloom_filter_joins_are_exact_for_any_filter_size(
    spark, set_conf, limit, key_type
):
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    left_df = spark.range(3000).selectExpr("id", "nullif(id % 2000, 7) AS key")
    right_df = spark.range(300).selectExpr(
        f"cast(nullif(id % 250 * 9, 18) AS {key_type}) AS key", "id AS extra"
    )
    bloom_join = BloomFilterJoin(right_df, ["key"])
    for how, join in (
        ("left_semi", bloom_join.matching),
        ("left_anti", bloom_join.unmatched),
        ("left", bloom_join.extend),
    ):
        expected_df = left_df.join(right_df, "key", how)
        assert_same_rows(join(left_df).select(expected_df.columns), expected_df)


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    df = spark.range(5000).selectExpr("id", "nullif(id % 4900, 3) AS key")
    candidate_ids, unique_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_candidate_duplicates(df, ["key"])
    )
    assert sorted(candidate_ids + unique_ids) == list(range(5000))
    assert {*range(100), *range(4900, 5000)} <= set(candidate_ids) and len(
        candidate_ids
    ) < 250


def test_merge_shuffles_only_affected_records(spark, set_conf, tmp_path):
    set_conf(BROADCAST_LIMIT_SETTING, 4096)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    facility_names = [rng.randbytes(500).hex() for _ in range(4000)]
    records = [
        {"document_id": f"d{i % 3950}", "local_nome": name}
        for i, name in enumerate(facility_names)
    ]
    doses_df = checkpoint_as_table(create_doses_df(spark, records))
    export_lines = [
        ";".join(EXPORT_COLUMNS),
        *(f"d{i}" + ";" * 31 for i in range(3850, 4050)),
    ]
    numbered_lines = [
        ("a.csv", line_no, text) for line_no, text in enumerate(export_lines, 1)
    ]
    lines_df = spark.createDataFrame(
        numbered_lines, ["file_name", "line_no", "line_text"]
    )
    rows = []

    def run_merge():
        rows.extend(
            merge_exports_into_records(doses_df, lines_df, str(tmp_path)).collect()
        )

    assert (
        stage_metric_total(spark, run_merge, "shuffleWriteBytes")
        < sum(map(len, facility_names)) / 4
    )
    expected = {
        record["document_id"]: (record["local_nome"], "kept") for record in records
    }
    expected |= {
        f"d{i}": (None, "updated" if i < 3950 else "inserted")
        for i in range(3850, 4050)
    }
    assert sorted(
        (row.document_id, (row.local_nome, row.action)) for row in rows
    ) == sorted(expected.items())
    assert_same_rows(
        current_doses(spark, str(tmp_path)).read(), [row[:-1] for row in rows]
    )
