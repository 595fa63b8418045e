"""Shared model training utilities: bounded stratified sampling and L-BFGS optimization."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, shiftrightunsigned, xxhash64

MAX_CLASSES = 256


def count_by_class(df: DataFrame, label: Column) -> dict:
    """Return the row count per non-null label, sorted by label. Raise if there are more than `MAX_CLASSES` labels."""
    class_counts = (
        df.filter(label.isNotNull())
        .groupBy(label.alias("label"))
        .count()
        .orderBy("label")
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"a model can tell at most {MAX_CLASSES} labels apart")
    return dict(class_counts)


def stratified_sample(
    df: DataFrame, key: str, label: Column, class_counts: dict, max_keys: int
) -> DataFrame:
    """Sample the rows of at most `max_keys` values of `key`, using a hash so the result is independent of partitioning.

    Each class in `class_counts` gets an equal quota. Smaller classes are kept in full and their unused quota is
    redistributed to the others.
    """
    if not class_counts:
        return df.limit(0)
    fractions, remaining = {}, max_keys
    for class_label in sorted(class_counts, key=class_counts.get):
        quota = min(
            class_counts[class_label], remaining / (len(class_counts) - len(fractions))
        )
        fractions[class_label], remaining = (
            quota / class_counts[class_label],
            remaining - quota,
        )
    fraction = create_map(
        *(lit(item) for entry in fractions.items() for item in entry)
    )[label]
    scaled_hash = shiftrightunsigned(xxhash64(key), 11) / float(2**53) / fraction
    sampled_df = df.filter(scaled_hash < 1)
    if sum(class_counts.values()) <= max_keys:
        return sampled_df
    threshold = (
        sampled_df.select(scaled_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_keys)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sampled_df.filter(scaled_hash <= lit(threshold))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize `objective` with L-BFGS and return the solution. `objective` must return a loss and its gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-7 * max(loss, 1):
            break
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history` (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
