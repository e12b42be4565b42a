"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned

MAX_LABELS = 256

_LBFGS_HISTORY_SIZE = 8


def sample_by_label(
    df: DataFrame, label_col: str, rows_per_label: int, row_hash: Column
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of about `rows_per_label` rows per label, and the sampling rates.

    The sample is capped at `rows_per_label` times the number of labels. Rows are selected by the
    64-bit `row_hash`. Rows with a null label are excluded, and the sample is deduplicated.
    """
    label_counts = (
        df.where(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"The column {label_col} has more than {MAX_LABELS} values.")
    rates = {
        label: min(rows_per_label / count, 1.0) for label, count in sorted(label_counts)
    }
    if not rates:
        return df.limit(0), rates
    rate = create_map(*(lit(part) for entry in rates.items() for part in entry))[
        col(label_col)
    ]
    sample_key = shiftrightunsigned(row_hash, 11) / 2.0**53 / rate
    sampled = df.where(sample_key < 1).distinct()
    return sampled.orderBy(sample_key).limit(rows_per_label * len(rates)), rates


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS.

    Stops once the mean relative loss improvement over the last three steps is at most `tolerance`.
    `objective` must return a non-negative loss and its gradient.
    """
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = [loss]
    while len(losses) < 4 or losses[-4] - loss > 3 * tolerance * max(loss, 1):
        direction = _descent_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 4
            if step_size < 1e-8:
                return params
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the estimated inverse Hessian to the negative gradient using the two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
