"""Fast array indexing for hot loops."""

import numpy as np


def pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return `values[..., positions]` for in-range positions, skipping a bounds check slower than the lookup itself."""
    return values.take(positions, axis=-1, mode="wrap")
