"""NumPy helpers for ragged arrays: variable-length runs concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Allocating and freeing a block this large makes malloc reuse the memory of smaller arrays instead of returning
# it to the OS each time. Without this, a task spends much of its time on page faults.
np.empty(31 << 20, np.uint8)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each run to one value; an empty run gives 0."""
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[nonempty_runs])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[nonempty_runs] = reduced
    return result


def is_run_start(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    mask = np.ones(len(sorted_keys[0]), np.bool_)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return mask


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(is_run_start(keys[order])))[1:]:
        yield int(keys[indices[0]]), indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with a single row containing all ``values``."""
    return to_list_array(values, np.array([0, len(values)]))


class RaggedArray:
    """A ragged array that copies whole runs of ``values``, which is several times faster than element-wise indexing."""

    def __init__(self, values: np.ndarray, counts: np.ndarray) -> None:
        self._type = values.dtype
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
            pa.py_buffer(np.ascontiguousarray(values)),
        ]
        self._runs = pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)

    def take(self, indices: np.ndarray | pa.Array) -> np.ndarray:
        """Return the runs at ``indices``, concatenated."""
        selected = self._runs.take(indices)
        return np.frombuffer(
            selected.buffers()[2] or b"",
            self._type,
            selected.total_values_length // self._type.itemsize,
        )


class HashIndex:
    """Maps a set of 64-bit hashes to dense ids, optimized for bulk lookups where most hashes are misses."""

    _SHIFT = np.uint64(44)

    def __init__(self, hashes: np.ndarray) -> None:
        sorted_hashes = np.sort(hashes)
        self.hashes = sorted_hashes[is_run_start(sorted_hashes)]

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` that match the index, and the id of each match."""
        positions = np.flatnonzero(
            self._occupied.take((hashes >> self._SHIFT).view(np.int64))
        )
        ids = np.minimum(np.searchsorted(self.hashes, hashes[positions]), len(self) - 1)
        is_match = self.hashes[ids] == hashes[positions]
        return positions[is_match], ids[is_match]

    @cached_property
    def _occupied(self) -> np.ndarray:
        occupied = np.zeros(1 << (64 - int(self._SHIFT)), np.bool_)
        occupied[self.hashes >> self._SHIFT] = True
        return occupied
