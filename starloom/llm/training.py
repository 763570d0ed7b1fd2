"""Shared classifier training utilities: bounded sampling, a holdout split and an optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from starloom.llm.columns import column, sanitize_utf8
from starloom.session import materialize

NUM_FOLDS = 5


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set, based on the CRC-32 of its key as a string.

    Rows with a null key are never held out.
    """
    fold = crc32(column(key).cast("string").cast("binary")) % NUM_FOLDS
    return fold.eqNullSafe(0)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    key_col: str,
    text_col: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_rows`` full texts with integer labels, totalling at most ``max_bytes``.

    Sampling is hash-based, so it is independent of partitioning; sort by ``draw`` for a
    deterministic order. Null labels, null keys and labels without a document are excluded. Rows are
    deduplicated on text and label. The corpus is scanned once and is not shuffled.
    """
    typed_labels = labels.select(
        column(key_col).alias("key"), column(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        typed_labels.dropna()
        .distinct()
        .orderBy(xxhash64("key"), "key", "label")
        .limit(max_rows)
    )
    examples = materialize(
        documents.select(
            column(key_col).alias("key"), sanitize_utf8(text_col).alias("text")
        )
        .join(broadcast(sampled_labels), "key")
        .select(coalesce("text", lit("")).alias("text"), "label")
        .withColumns({"draw": xxhash64("text", "label"), "size": octet_length("text")})
        .filter(col("size") <= max_bytes)
        .distinct()
    )
    sizes = (
        examples.select("draw", "size").orderBy("draw").limit(max_rows + 1).toArrow()
    )
    cumulative_bytes = np.cumsum(sizes["size"].to_numpy()[:max_rows])
    cutoff = np.searchsorted(cumulative_bytes, max_bytes, side="right")
    if cutoff < len(sizes):
        examples = examples.filter(col("draw") < sizes["draw"][cutoff].as_py())
    return examples.drop("size")


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS. ``objective`` returns the loss and its gradient."""
    x, history = x0, deque(maxlen=8)
    loss, gradient = objective(x)
    for _ in range(steps):
        direction = _descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            next_loss, next_gradient = objective(x + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        delta_x = step_size * direction
        delta_grad = next_gradient - gradient
        improvement = loss - next_loss
        x = x + delta_x
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
        if delta_x @ delta_grad > 1e-12:
            history.append((delta_x, delta_grad))
        else:
            history.clear()
    return x


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-values))


def softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction = direction - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction = direction * (delta_x @ delta_grad / (delta_grad @ delta_grad))
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
        )
    return direction
