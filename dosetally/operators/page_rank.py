"""PageRank of a weighted directed graph.

The scores are proportional to the ``y`` that solves ``y = 1 + A y``, where ``A`` is the damped transition
matrix. Dangling nodes need no special handling: their lost mass would be redistributed uniformly, which
only rescales ``y``. Each node tracks an estimate of ``y`` and the residual of its equation; if no
residual exceeds ``e``, no estimate has a relative error above ``e``.
"""

import sys
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.operators.aggregates import grand_total
from dosetally.operators.joins import as_lookup, checkpoint_measured, fits_broadcast
from dosetally.workspace import checkpoint_as_table

_STEPS_PER_ROUND = 8
_BROADCAST_STEPS = 16 * _STEPS_PER_ROUND
_RESIDUALS = [f"residual_{step}" for step in range(_STEPS_PER_ROUND + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``(node, score)`` for the distinct ``nodes(node)`` and their ``edges(source, target, weight)``.

    The scores sum to 1, each within a relative error of twice ``tolerance``. Every few steps the
    estimates are extrapolated from the residual history (Sidi, "Vector extrapolation methods with
    applications to solution of large systems of equations and to PageRank computations", 2008), which
    takes far fewer steps, and therefore shuffles, than plain power iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = checkpoint_as_table(_build_transitions(nodes, edges, damping))
    state = nodes.select(
        "node", F.lit(0.0).alias("estimate"), F.lit(1.0).alias(_RESIDUALS[0])
    )
    # Every broadcast goes through the driver, so the total across all steps must stay within the limit. Each step has
    # one row per node, so a single size check covers them all.
    worst_case = nodes.select(
        "node",
        *(F.lit(-sys.float_info.max).alias(name) for name in ("estimate", *_RESIDUALS)),
    )
    broadcasts_left = (
        _BROADCAST_STEPS if fits_broadcast(worst_case, times=_BROADCAST_STEPS) else 0
    )
    max_residual = 1.0
    while max_residual > tolerance:
        run_steps = _run_broadcast_steps if broadcasts_left > 0 else _run_shuffle_steps
        broadcasts_left -= _STEPS_PER_ROUND
        state, max_residual = _extrapolate(
            checkpoint_as_table(run_steps(state, transitions))
        )
    return state.select(
        "node", (F.col("estimate") / grand_total(state, "estimate")).alias("score")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the ``(node, target, share)`` transitions, including a zero-weight self-loop for each node."""
    out_weights = as_lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    )
    damped = edges.join(out_weights, "source").select(
        "source", "target", damping * F.col("weight") / F.col("leaving")
    )
    return damped.union(nodes.select("node", "node", F.lit(0.0))).toDF(
        "node", "target", "share"
    )


def _run_broadcast_steps(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add one round of residuals using broadcast joins. Self-loops carry existing columns forward, saving a join."""
    for src_col, dst_col in pairwise(_RESIDUALS):
        passthrough_aggs = [
            F.expr(f"max(if(node = target, {col}, null)) AS {col}")
            for col in state.columns[1:]
        ]
        state = _propagate_residual(
            F.broadcast(state), transitions, src_col, dst_col, *passthrough_aggs
        )
    return state


def _run_shuffle_steps(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add one round of residuals using shuffle joins. The join hint stops Spark from auto-broadcasting.

    Each step is checkpointed because AQE can split a high-degree node's skewed join partition only if the other
    side is not an aggregate.
    """
    steps = [checkpoint_measured(state).rows]
    for src_col, dst_col in pairwise(_RESIDUALS):
        steps.append(
            checkpoint_measured(
                _propagate_residual(
                    steps[-1].hint("shuffle_hash"), transitions, src_col, dst_col
                )
            ).rows
        )
    unioned_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), steps)
    return unioned_df.groupBy("node").agg(
        *[F.max(name).alias(name) for name in unioned_df.columns[1:]]
    )


def _propagate_residual(
    state: DataFrame, transitions: DataFrame, src_col: str, dst_col: str, *aggs: Column
) -> DataFrame:
    """Compute ``A`` times the residual in ``src_col`` as ``dst_col``, along with any extra ``aggs`` per node."""
    return (
        transitions.join(state, "node")
        .groupBy("target")
        .agg(*aggs, F.expr(f"sum({src_col} * share) AS {dst_col}"))
        .withColumnRenamed("target", "node")
    )


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float]:
    """Return the best linear combination of the steps in ``history`` and its maximum absolute residual.

    Falls back to the last step if that is better, so convergence is never slower than without extrapolation.
    """
    candidate_weights = [
        _least_squares_weights(history),
        np.eye(_STEPS_PER_ROUND + 1)[-1],
    ]
    errors = [F.abs(_weighted_sum(weights)) for weights in candidate_weights]
    norms = history.agg(
        *[F.struct(F.sum(error), F.max(error)) for error in errors]
    ).first()
    weights, (_, max_residual) = min(
        zip(candidate_weights, norms), key=lambda candidate: candidate[1][0] or 0.0
    )
    state = history.select(
        "node",
        (F.col("estimate") + _weighted_sum(1 - np.cumsum(weights)[:-1])).alias(
            "estimate"
        ),
        _weighted_sum(weights).alias(_RESIDUALS[0]),
    )
    return state, max_residual or 0.0


def _least_squares_weights(history: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the L2 norm of the weighted sum of the residuals."""
    size = _STEPS_PER_ROUND + 1
    rows, columns = np.triu_indices(size)
    dot_products = history.selectExpr(
        *[
            f"coalesce(sum({_RESIDUALS[row]} * {_RESIDUALS[column]}), 0)"
            for row, column in zip(rows, columns)
        ]
    ).first()
    gram_matrix = np.zeros((size, size))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = dot_products
    weights = np.linalg.solve(
        gram_matrix / (gram_matrix.max() or 1.0) + 1e-14 * np.eye(size), np.ones(size)
    )
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{residual} * {weight:.17e}"
            for residual, weight in zip(_RESIDUALS, weights)
        )
    )
