"""Training utilities shared by the small classifiers: a holdout split and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout fold, whose labels must not be used for training."""
    return crc32(col(id_column).cast("string").cast("binary")) % FOLDS == 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero, clipping parameters below at `floor`."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * direction, floor)
    return params
