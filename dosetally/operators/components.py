"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.operators.joins import MeasuredCheckpoint, as_lookup, checkpoint_measured
from dosetally.workspace import checkpoint_as_table


def with_component(df: DataFrame, node_col: str, input_edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node_col``.

    ``input_edges`` has two columns of node ids; direction, duplicate edges and self-loops are ignored.
    Each component is labelled with one of its node ids, and an isolated node with its own.

    Each iteration merges every node into the node with the lowest hash within two hops. This shrinks any graph
    by a constant factor, so even a long path needs only a logarithmic number of iterations, each smaller
    than the last (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    remaining_edges = _simplify_edges(input_edges.toDF("a", "b"))
    merge_history = []
    while remaining_edges.count:
        edges = checkpoint_as_table(remaining_edges.rows)
        merges = _find_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merges)
        remaining_edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merges.lookup), "b", merges.lookup
            )
        )

    labelled_df = df.withColumn("component", F.col(node_col))
    if not merge_history:
        return labelled_df
    component_mapping = merge_history.pop()
    for merges in reversed(merge_history):
        component_mapping = checkpoint_measured(
            _relabel_nodes(merges.rows, "target", component_mapping.lookup)
        )
    return _relabel_nodes(labelled_df, "component", component_mapping.lookup)


def _simplify_edges(edges: DataFrame) -> MeasuredCheckpoint:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return checkpoint_measured(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> MeasuredCheckpoint:
    """Return ``(node, target)``, mapping each node to the node with the lowest hash within two hops."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("node"))
        for col in "ab"
    ]
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    directed_edges = edges.select(
        F.inline(directions), F.least(*endpoints).alias("lower_end")
    )
    # AQE can split a high-degree node's skewed join partition only if the other side is materialized, not an aggregate.
    one_hop_min = as_lookup(
        directed_edges.groupBy("b").agg(F.min("lower_end").alias("lowest"))
    )
    two_hop_min = (
        directed_edges.join(one_hop_min, "b").groupBy("a").agg(F.min("lowest")["node"])
    )
    return checkpoint_measured(two_hop_min.toDF("node", "target"))


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets, leaving unmapped nodes unchanged."""
    targets = merges.select(
        F.col("node").alias(column), F.col("target").alias("_target")
    )
    return (
        df.join(targets, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .select(df.columns)
    )
