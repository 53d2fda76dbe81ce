"""Shared classifier training utilities: bounded stratified sampling of texts and an optimizer for smooth losses."""

import warnings
from collections import deque
from collections.abc import Callable, Hashable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
)

from chainsieve.llm.frames import uniform

MAX_CLASSES = 1_000
MAX_STEPS = 5_000


def class_sizes(examples: DataFrame) -> dict[Hashable, int]:
    """Return the row count for each ``label``, ordered by label."""
    sizes = (
        examples.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} different labels")
    return dict(sizes)


def sample_per_class(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``text`` values per ``label``, keeping those with the lowest hashes.

    A hash threshold prefilters each class to about twice the limit before any text is shuffled.
    """
    distinct_counts = (
        examples.dropna()
        .groupBy("label")
        .agg(approx_count_distinct("text"))
        .limit(MAX_CLASSES)
        .collect()
    )
    thresholds = create_map(
        *(
            lit(x)
            for label, count in distinct_counts
            for x in (label, 2 * limit / count)
        )
    )
    sample_key = uniform(col("text"))
    candidates = (
        examples.select("label", "text")
        .filter(sample_key < thresholds[col("label")])
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(sample_key))
    sample = (
        candidates.withColumn("place", rank).filter(col("place") <= limit).drop("place")
    )
    return sample.repartition(examples.sparkSession.sparkContext.defaultParallelism)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a convex loss with L-BFGS, starting from zero, until the relative improvement is within ``tolerance``."""
    params = np.zeros(num_params)
    history = deque(maxlen=10)
    loss, gradient = loss_and_gradient(params)
    for _ in range(MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        next_loss, next_gradient = loss_and_gradient(params + step)
        while (
            next_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12
        ):
            step /= 2
            next_loss, next_gradient = loss_and_gradient(params + step)
        if loss - next_loss <= tolerance * loss:
            return params + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    warnings.warn(
        f"The fit had not converged after {MAX_STEPS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
