"""Compressed sparse row (CSR) matrices with row-wise multiplication (Gustavson, 1978)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)

# Multiplications per block of a matrix product, chosen so that the intermediate arrays fit in the CPU cache.
_BLOCK_WORK = 1 << 16


class CooEntries(NamedTuple):
    """Matrix entries in coordinate (COO) format, sorted by row and then by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class CsrMatrix:
    """A CSR matrix. Row ``r`` is stored in ``columns`` and ``values`` at ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, row_sizes: np.ndarray) -> CsrMatrix:
        """Build an incidence matrix in which row ``r`` has ones in the next ``row_sizes[r]`` consecutive columns."""
        offsets = counts_to_offsets(row_sizes)
        width = int(offsets[-1])
        return cls(
            offsets, np.arange(width), np.broadcast_to(np.int32(1), width), width
        )

    def transposed(self) -> CsrMatrix:
        order = np.argsort(self.columns, kind="stable")
        offsets = counts_to_offsets(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(
            offsets,
            counts_to_run_ids(np.diff(self.offsets))[order],
            self.values[order],
            len(self.offsets) - 1,
        )

    def work_offsets(self, other: CsrMatrix) -> np.ndarray:
        """Return the cumulative multiplication count before each row of the product with ``other``, then the total."""
        return counts_to_offsets(np.diff(other.offsets)[self.columns])[self.offsets]

    def times(
        self, other: CsrMatrix, block_work: int = _BLOCK_WORK
    ) -> Iterator[CooEntries]:
        """Yield the product in blocks of whole rows, each up to ``block_work`` multiplications plus its last row.

        Each output row is a linear combination of the rows of ``other``, weighted by the entries of the input row.
        Instead of the textbook dense accumulator, a single sort merges all rows of a block.
        """
        work_offsets = self.work_offsets(other)
        block_starts = np.flatnonzero(is_run_start(work_offsets[:-1] // block_work))
        for start_row, stop_row in pairwise(
            [*block_starts.tolist(), len(work_offsets) - 1]
        ):
            block_slice = slice(self.offsets[start_row], self.offsets[stop_row])
            starts = other.offsets[self.columns[block_slice]]
            sizes = other.offsets[1:][self.columns[block_slice]] - starts
            other_indices = concat_ranges(starts, sizes)
            rows = counts_to_run_ids(np.diff(work_offsets[start_row : stop_row + 1]))
            columns = other.columns[other_indices]
            flat_indices = rows * other.width + columns
            order = np.argsort(flat_indices, kind="stable")
            run_starts = np.flatnonzero(is_run_start(flat_indices[order]))
            sums = np.add.reduceat(
                (
                    np.repeat(self.values[block_slice], sizes)
                    * other.values[other_indices]
                )[order],
                run_starts,
            )
            yield CooEntries(
                start_row + rows[order[run_starts]], columns[order[run_starts]], sums
            )
