import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dosetally.operators import (
    aggregates,
    columns,
    filters,
    joins,
    layout,
    quantiles,
    ranking,
    stages,
)
from dosetally.operators.numbering import number_rows
from dosetally.operators.sampling import sample_per_group
from tests.comparison import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        ("z", "E", 2, 1),
        ("z", "D", 2, 2),
        ("z", "C", 1, 3),
        ("z", "B", 1, 4),
        ("z", "A", 0, 5),
        (None, "A", 4, 6),
    ]
    return spark.createDataFrame(rows, "g string, item string, n long, seen int")


@pytest.fixture
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


def items(df, *extra_cols):
    """Return the items in group ``z`` sorted by name, as tuples if ``extra_cols`` are given."""
    rows = sorted(df.filter("g = 'z'").select("item", *extra_cols).collect())
    return [tuple(row) if extra_cols else row.item for row in rows]


@pytest.mark.parametrize(
    ("names", "keywords", "position"),
    [
        (["id", "paciente_uf", "local_uf"], ["uf"], 1),
        (["id", "manufacturer", "paciente_uf"], ["uf"], 1),
        (["id", "paciente_uf", "local_uf"], ["local", "uf"], 2),
        (["id", '"VACINA_NOME"'], ["vacina_nome"], 1),
        (["id", "paciente_uf"], ["UF"], 0),
    ],
)
def test_column_position_returns_first_column_matching_all_keywords(
    names, keywords, position
):
    assert columns.column_position(names, *keywords) == position


def test_column_position_warns_or_raises_when_no_column_matches(caplog):
    columns.column_position(["id"], "uf")
    assert "falling back" in caplog.text
    with pytest.raises(ValueError, match="No column name"):
        columns.column_position(["id"], "uf", strict=True)
    with pytest.raises(ValueError, match="no columns"):
        columns.column_position([], "uf")


def test_resolves_and_projects_columns_with_special_characters(spark):
    df = spark.createDataFrame([(1, "SP")], ["id", "a.`UF`"])
    projected_df = columns.project_columns(
        df, state=columns.resolve_column(df, "uf"), df="id"
    )
    assert projected_df.first().asDict() == {"state": "SP", "df": 1}


def test_missing_value_filters(spark):
    df = spark.createDataFrame(
        [("x",), (" ",), ("NA",), ('""',), ("",), (None,)], "v string"
    )

    def collect_values(result_df):
        return [row.v for row in result_df.collect()]

    assert collect_values(filters.drop_nulls(df, ["v"])) == ["x", " ", "NA", '""', ""]
    assert collect_values(filters.drop_empty(df, ["v"])) == ["x", " ", "NA", '""']
    assert collect_values(filters.drop_blanks(df, ["v"])) == ["x", " ", "NA"]
    assert collect_values(filters.nullify_tokens(df, ["v"])) == [
        "x",
        " ",
        None,
        '""',
        None,
        None,
    ]


def test_counts_and_sums(counts):
    assert_same_rows(aggregates.row_count(counts), [(6,)])
    assert_same_rows(aggregates.group_count(counts, ["g"]), [("z", 5), (None, 1)])
    assert_same_rows(aggregates.group_sum(counts, ["g"], "n"), [("z", 6)])
    assert_same_rows(
        aggregates.group_sum(counts, ["g"], "n", drop_null_keys=False),
        [("z", 6), (None, 4)],
    )


def test_group_collect_orders_by_value_then_tiebreaker(counts):
    expected = [
        ("z", 6, [("E", 2), ("D", 2), ("C", 1), ("B", 1), ("A", 0)]),
        (None, 4, [("A", 4)]),
    ]
    assert_same_rows(
        aggregates.group_collect(counts, ["g"], "item", "n", "seen"), expected
    )


def test_share_of_total_and_share_of_group(counts):
    assert items(aggregates.share_of_total(counts, "n"), "share_pct")[-2:] == [
        ("D", 20.0),
        ("E", 20.0),
    ]
    assert (
        aggregates.share_of_group(counts, ["g"], "n")
        .filter("g IS NULL")
        .first()
        .share_pct
        == 100
    )
    assert (
        aggregates.share_of_total(counts.filter("n = 0"), "n").first().share_pct is None
    )


def test_ranking_operators_handle_ties(counts):
    expected_ranks = [("A", 5), ("B", 3), ("C", 3), ("D", 1), ("E", 1)]
    assert items(ranking.rank_in_group(counts, ["g"], "n"), "rank") == expected_ranks
    assert items(ranking.top_n_with_ties(counts, ["g"], "n")) == ["B", "C", "D", "E"]
    assert items(ranking.top_n_exact(counts, ["g"], "n", "item"), "position") == [
        ("B", 3),
        ("D", 1),
        ("E", 2),
    ]
    assert items(
        ranking.top_n_first_seen(counts, ["g"], "item", "seen", 1, weight="n")
    ) == ["E"]
    assert items(
        ranking.top_n_first_seen(counts, ["g"], "item", F.col("seen") * -1, 2)
    ) == ["A", "B"]
    assert items(ranking.group_max_rows(counts, ["g"], "n")) == ["D", "E"]
    assert items(ranking.dedupe_by_key(counts, ["g"], [F.desc("n"), "item"])) == ["D"]


def test_sorting_in_mixed_directions(counts):
    assert [row.seen for row in ranking.sort_rows(counts, "-n", "item").collect()] == [
        6,
        2,
        1,
        4,
        3,
        5,
    ]
    top_df = ranking.top_k(counts, ["-n", "item"], 2)
    assert [row.seen for row in top_df.collect()] == [6, 2]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (10, False)])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, set_conf, counts, limit, broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(joins.BROADCAST_LIMIT_SETTING, limit)
    joined_df = joins.lookup_join(
        counts,
        spark.createDataFrame([("z", "Sul"), ("Z", "Norte")], ["g", "region"]),
        "g",
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
    assert Counter(row.region for row in joined_df.collect()) == {"Sul": 5, None: 1}


def test_rebalance_produces_equal_partition_sizes(spark):
    sizes = (
        layout.rebalance(spark.range(0, 2400, 1, 1))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in sizes] == [100] * 24


def test_materialized_unpersists_on_exit(spark):
    with layout.materialized(spark.range(5)) as cached_df:
        assert cached_df.storageLevel.useMemory
    assert not cached_df.storageLevel.useMemory


def test_number_rows_follows_sort_order_and_spreads_skewed_key(spark, many_partitions):
    df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 13)
    )
    rows = (
        number_rows(df, ["-key", "id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.position for row in rows] == list(range(1, 4001))
    assert rows == sorted(rows, key=lambda row: (-row.key, row.id))
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_medians_and_percentiles_are_exact(spark, many_partitions):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(40) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 10, 501, 1000])
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [(*pair, row_id) for row_id, pair in enumerate(pairs)], "g int, v int, id int"
    )
    expected_medians = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        quantiles.group_median(df, ["g"], "v", "id", "median"), expected_medians
    )

    histogram = quantiles.with_cumulative_weights(
        aggregates.group_count(df, ["g", "v"]), ["g"], "v"
    ).groupBy("g")
    assert_same_rows(histogram.agg(quantiles.histogram_median("v")), expected_medians)
    expected_p90 = [
        (key, sorted(values)[(9 * len(values) - 1) // 10])
        for key, values in groups.items()
    ]
    assert_same_rows(
        histogram.agg(quantiles.histogram_percentile("v", 90)), expected_p90
    )


def test_sample_per_group_is_exact_size_uniform_and_deterministic(spark):
    df = spark.range(100_000).withColumn(
        "g", F.when(F.col("id") < 7, "small").otherwise("large")
    )

    def collect_sample(input_df, seed):
        sample = defaultdict(set)
        for row in sample_per_group(input_df, ["g"], 1000, "id", seed).collect():
            sample[row.g, row.group_rows].add(row.id)
        return sample

    sample = collect_sample(df, 1)
    assert {key: len(ids) for key, ids in sample.items()} == {
        ("small", 7): 7,
        ("large", 99_993): 1000,
    }
    assert all(
        60 < count < 140
        for count in Counter(
            row_id // 10_000 for row_id in sample["large", 99_993]
        ).values()
    )
    assert collect_sample(df.repartition(3), 1) == sample != collect_sample(df, 2)


def test_stage_totals_pivot_and_fastest_engine(spark):
    entries = [("b", 1, 1.0, None), ("a", 2, 1.0, 2.0), ("c", 3, float("nan"), 0.5)]
    timings_df = spark.createDataFrame(
        entries, "e string, no int, read double, sort double"
    )
    log_df = stages.with_stage_total(timings_df, ["read", "sort"])
    stage_names = ["read", "sort", "total"]
    expected_pivot = [
        ("read", 1.0, 1.0, None),
        ("sort", 2.0, 0.0, None),
        ("total", 3.0, 1.0, None),
    ]
    assert_same_rows(
        stages.pivot_stage_seconds(log_df, "e", stage_names, ["a", "b", "absent"]),
        expected_pivot,
    )
    expected_fastest = [("read", "b", 1.0), ("sort", "b", 0.0), ("total", "b", 1.0)]
    assert_same_rows(
        stages.fastest_engine_per_stage(
            log_df.filter("no < 3"), "e", stage_names, "no"
        ),
        expected_fastest,
    )


@pytest.mark.parametrize(
    ("rows", "limit", "is_broadcast"),
    [(0, 0, True), (100, 10**4, True), (100, 10**3, False)],
)
def test_checkpoint_measured_broadcasts_only_within_size_limit(
    spark, set_conf, rows, limit, is_broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(joins.BROADCAST_LIMIT_SETTING, limit)
    checkpoint = joins.checkpoint_measured(spark.range(rows).distinct())
    assert checkpoint.count == checkpoint.rows.count() == rows
    assert (
        "Broadcast" in physical_plan(spark.range(9).join(checkpoint.lookup, "id"))
    ) == is_broadcast
