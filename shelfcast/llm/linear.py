"""Sparse linear models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    to_list_array,
    is_run_start,
    counts_to_offsets,
    reduce_runs,
)
from shelfcast.llm.tasks import Columns, flat, list_sizes

SPARSE_COLUMNS = "features ARRAY<INT>, values ARRAY<FLOAT>"

_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``r`` has its ``features`` and ``values`` at ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, features: np.ndarray, row_weights: np.ndarray
    ) -> SparseRows:
        """Build a matrix of (row, feature) occurrence counts, scaled by ``row_weights``."""
        packed_keys = np.sort((rows << 32) + features)
        run_starts = np.flatnonzero(is_run_start(packed_keys))
        rows = packed_keys[run_starts] >> 32
        counts = np.diff(run_starts, append=len(packed_keys))
        offsets = np.searchsorted(rows, np.arange(len(row_weights) + 1))
        return cls(
            offsets,
            packed_keys[run_starts].astype(np.int32),
            (counts * row_weights[rows]).astype(np.float32),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseRows:
        return cls(
            counts_to_offsets(list_sizes(table["features"])),
            flat(table["features"]),
            flat(table["values"]),
        )

    def columns(self) -> Columns:
        return {
            "features": to_list_array(self.features, self.offsets),
            "values": to_list_array(self.values, self.offsets),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        return reduce_runs(
            np.add, weights.take(self.features) * self.values, self.offsets
        )

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.features,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            n_features,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
) -> np.ndarray:
    """Run L-BFGS until convergence on a smooth ``objective`` that returns its value and gradient."""
    point = initial_point
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if value - trial[0] <= 1e-6 * max(abs(value), 1):
            return point + step
        if step @ (gradient_delta := trial[1] - gradient) > 0:
            history.append((step, gradient_delta))
        point, (value, gradient) = point + step, trial
    raise RuntimeError(f"the fit did not settle in {_MAX_ITERATIONS} steps")


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
