"""Shared training utilities for the small models: bounded, deterministic sampling and loss minimisation."""

import math
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.operators.joins import as_lookup, checkpoint_measured


def sample_by_hash(
    df: DataFrame, sample_hash: Column, target_rows: int, total_rows: int
) -> DataFrame:
    """Sample about ``target_rows`` of ``total_rows`` by keeping those with the lowest 64-bit ``sample_hash``."""
    return (
        df
        if total_rows <= target_rows
        else df.filter(sample_hash < (target_rows << 64) // total_rows - (1 << 63))
    )


def sample_labels(
    labels_df: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return a ``(doc_id, label)`` lookup table for at most ``max_documents`` ids sampled by hash.

    Rows with a null id or label are ignored. An id is labelled true if any of its labels is non-zero.
    """
    valid_df = labels_df.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    sample_hash = F.xxhash64(F.lit("labels"), "doc_id")
    sampled_df = (
        sample_by_hash(valid_df, sample_hash, max_documents, valid_df.count())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return as_lookup(sampled_df.orderBy(sample_hash).limit(max_documents))


def collect_examples(
    examples_df: DataFrame, size: Column, max_rows: int, max_size: int
) -> pa.Table:
    """Collect distinct, untruncated examples in ``draw`` hash order, up to ``max_rows`` and a total of ``max_size``."""
    eligible_df = checkpoint_measured(
        examples_df.withColumn("size", size)
        .filter(F.col("size") <= max_size)
        .distinct()
    ).rows
    sizes = eligible_df.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    num_rows = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_size, side="right")
    )
    within_bounds = (
        F.col("draw") <= sizes["draw"][num_rows - 1].as_py()
        if num_rows
        else F.lit(False)
    )
    return eligible_df.filter(within_bounds).toArrow().sort_by("draw")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` with L-BFGS. The objective must return its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=10)
    while True:
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        if not value - trial[0] > 1e-7 * max(1.0, abs(value)):
            return point
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, math.sqrt(gradient @ gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ result) / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - (gradient_delta @ result) / (step @ gradient_delta)) * step
    return result
