"""Shared classifier training utilities: bounded sampling of labelled texts and a small L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from ledgerlake.llm.corpus import doc_id, sanitized_text

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
_LBFGS_HISTORY_SIZE = 20


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``folds`` equals ``fold``. Null ids return false."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(False))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents by id hash, returning ``text``, ``label`` and the hash as ``draw``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are ids with conflicting
    labels. Documents are deduplicated by id.
    """
    valid_labels = labels.select(doc_id(), col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.filter(col("label") == col("highest"))
    matched_labels = consistent_labels.join(
        documents.select(doc_id()), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_documents)
    )
    # Broadcast the sampled labels to avoid shuffling the corpus; the limit bounds the broadcast size.
    texts = documents.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("draw", "label").agg(F.min(sanitized_text()).alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Objective, initial_point: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, stopping when the relative improvement is at most ``tolerance``."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_compute_lbfgs_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if not value - trial[0] > tolerance * max(abs(value), 1):
            return point + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
