import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosetally.operators.components import with_component
from dosetally.operators.joins import BROADCAST_LIMIT_SETTING
from dosetally.operators.page_rank import page_rank
from dosetally.operators.spelling import single_edit_pairs, text_digest
from dosetally.queries.patients import facility_hub_scores
from dosetally.statements import sql_statements
from tests.comparison import executed_plans, run_sql
from tests.made_up import generate_edge_case_tables, write_tables


def collect_groups(df, member_col):
    groups = defaultdict(set)
    for row in df.collect():
        groups[row.component].add(row[member_col])
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def is_one_deletion_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def compute_stationary_distribution(nodes, edge_weights):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def test_connected_components_of_long_chain_star_cycle_and_isolated_nodes(spark):
    edges = [(node, node + 1) for node in range(1500)] + [
        (2000, leaf) for leaf in range(2001, 2900)
    ]
    edges += [(2950, 2951), (2951, 2952), (2952, 2950), (2951, 2950), (2960, 2960)]
    components_df = with_component(
        spark.range(3000),
        "id",
        spark.createDataFrame([*edges, (2970, None)], "x long, y long"),
    )
    assert collect_groups(components_df, "id") == find_connected_components(
        range(3000), edges
    )


def test_single_edit_pairs_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("aé\U0001f489", k=rng.randrange(1, 9))) for _ in range(300)
    }
    words = sorted(
        words | {"x" * 900 + suffix for suffix in ("a", "b", "bcd")}, key=len
    )
    words_df = spark.createDataFrame([(word,) for word in words], ["word"]).withColumn(
        "id", text_digest(F.col("word"))
    )
    pairs = [
        pair
        for pair in itertools.combinations(words, 2)
        if is_one_deletion_apart(*pair)
    ]
    assert collect_groups(
        with_component(words_df, "id", single_edit_pairs(words_df, "word")), "word"
    ) == find_connected_components(words, pairs)


def test_single_edit_pairs_compare_very_long_strings_without_truncation(spark):
    padding = "É" * 50_000
    infixes = ["", "a", "b", "xyz"]
    words_df = spark.createDataFrame(
        [(infix, padding + infix + padding) for infix in infixes], ["middle", "word"]
    )
    components_df = with_component(
        words_df.withColumn("id", text_digest(F.col("word"))),
        "id",
        single_edit_pairs(words_df, "word"),
    )
    assert collect_groups(components_df, "middle") == {
        frozenset(infixes[:3]),
        frozenset(infixes[3:]),
    }


def test_single_edit_pair_count_is_linear_in_spelling_variants(spark):
    words_df = spark.createDataFrame(
        [(f"ALFA{chr(0x4E00 + offset)}",) for offset in range(1000)], ["word"]
    )
    assert single_edit_pairs(words_df, "word").count() <= 1000


def test_page_rank_handles_cycle_self_loop_dangling_and_isolated_nodes(spark):
    edge_weights = {(node, (node + 1) % 12): 1 for node in range(12)} | {
        (12, 0): 3,
        (12, 13): 1,
        (3, 3): 2,
    }
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edge_weights.items()],
        ["source", "target", "weight"],
    )
    scores = dict(page_rank(spark.range(15).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(
        compute_stationary_distribution(range(15), edge_weights), rel=2e-8
    )


def test_page_rank_uses_skew_join_for_high_degree_node(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    edges_df = spark.range(1, 10_000).selectExpr(
        "0L AS source", "id AS target", "1 AS weight"
    )
    with executed_plans(spark) as plans:
        page_rank(spark.range(10_000).toDF("node"), edges_df)
    iteration_plans = [plan for plan in plans if "Join" in plan and "residual" in plan]
    assert iteration_plans and all("skew=true" in plan for plan in iteration_plans)


def test_page_rank_avoids_per_iteration_broadcast_of_scores_that_fit_once(
    spark, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, 100_000)
    edge_weights = {(node, 0): 1 for node in range(1, 100)}
    edges_df = spark.range(1, 100).selectExpr(
        "id AS source", "0L AS target", "1 AS weight"
    )
    with executed_plans(spark) as plans:
        scores = dict(page_rank(spark.range(100).toDF("node"), edges_df).collect())
    iteration_plans = [plan for plan in plans if "Join" in plan and "residual" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
    assert scores == pytest.approx(
        compute_stationary_distribution(range(100), edge_weights), rel=2e-8
    )


def test_hub_scores_match_stationary_distribution(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    query = f"SELECT paciente_id, day, local_codigo FROM ({sql_statements()['dated_doses']}) ORDER BY seq"
    visits = sorted(
        {
            (patient, day): facility
            for patient, day, facility in run_sql(data_dir, query)
            if facility
        }.items()
    )
    edge_weights = Counter(
        (a, b)
        for (first, a), (second, b) in itertools.pairwise(visits)
        if first[0] == second[0] and a != b
    )
    expected_scores = compute_stationary_distribution(
        sorted({facility for _, facility in visits}), edge_weights
    )

    result = facility_hub_scores(spark, data_dir).collect()
    assert {row.facility: row.score for row in result} == pytest.approx(
        expected_scores, rel=2e-8
    )
    inbound_counts = Counter(target for _, target in edge_weights.elements())
    assert all(row.moves_in == inbound_counts[row.facility] for row in result)
