"""Size-limited sampling of training data, and the L-BFGS and Adam optimisers used to fit the models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, crc32, xxhash64

from martwright.operators.lookups import lookup
from martwright.scratch import materialize_with_metrics

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the row's id as a string, so that other tools can reproduce the split."""
    return crc32(col(key_col).cast("string").cast("binary")) % num_folds


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by content hash.

    Filtering before the sort means each task emits only its share of the sample instead of its top ``limit`` rows.
    """
    sample_key = _uniform_hash(df.columns)
    return df.filter(sample_key * df.count() < limit).orderBy(sample_key).limit(limit)


def balanced_sample(
    df: DataFrame, label_col: str, key_cols: Sequence[str], limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows with an equal quota per label. Labels below their quota keep all their rows.

    The sampling hash depends only on ``key_cols``. Rows are filtered within their partitions, avoiding a shuffle.
    """
    label_counts, metrics = materialize_with_metrics(
        df.groupBy(label_col).agg(count("*").alias("_size")), labels=count("*")
    )
    expected_rank = _uniform_hash(key_cols) * col("_size")
    sampled = lookup(df, label_counts, [label_col]).filter(
        expected_rank < limit / max(metrics["labels"], 1)
    )
    return sampled.orderBy(expected_rank, *key_cols).limit(limit).drop("_size")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize_lbfgs(
    objective: Objective, num_params: int, max_iter: int = 60, history_size: int = 6
) -> np.ndarray:
    """Minimize a convex ``objective`` with L-BFGS, starting from zero. It must return its value and gradient."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(max_iter):
        step = (
            -_apply_inverse_hessian(gradient, history)
            if history
            else -gradient / max(np.linalg.norm(gradient), 1.0)
        )
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement < 1e-5 * abs(loss) or step @ grad_delta <= 1e-12:
            break
        history.append((step, grad_delta))
    return params


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression with an L2 ``penalty`` and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty / 2 * weights @ weights
        )
        return loss, features.T @ (sigmoid(log_odds) - labels) + penalty * weights

    return minimize_lbfgs(objective, features.shape[1])


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Parameter arrays are updated in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to every parameter with learning rate ``rate``."""
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _uniform_hash(key_cols: Sequence[str]) -> Column:
    return xxhash64(*key_cols) / 2.0**64 + 0.5


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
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
