"""A count-min sketch (Cormode and Muthukrishnan, 2005), sharded into slices so that it scales with its input.

A slice consists of lines, each with ``DEPTH`` rows of 16 counters. An item's hash selects a slice, a line
and one counter in each row of that line. Since all of an item's counters are in the same slice, slices can be
merged and queried independently. A partition updates only a few counters, so it stores its sketch in sparse form:
the distinct *addresses* its items hash to, with their counts.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import is_run_start

DEPTH = 3
_COLUMN_BITS = 4
_LINE_BITS = 18
CELL_BITS = _LINE_BITS + DEPTH * _COLUMN_BITS


def compute_addresses(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Return each item's address: its slice shifted left by ``CELL_BITS``, plus its *cell* (line, column per row)."""
    return (hashes % np.uint64(slices << CELL_BITS)).view(np.int64)


def compute_cells(hashes: np.ndarray) -> np.ndarray:
    """Return the cell of each hash or address. Cells are independent of the number of slices."""
    return hashes & ((1 << CELL_BITS) - 1)


def build_sparse_sketch(
    hashes: np.ndarray, slices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the sparse sketch of one partition as (slices, entries), sorted by slice.

    Only "once" and "more than once" need to be distinguished, so an entry is a cell followed by a duplicate bit.
    """
    addresses = np.sort(compute_addresses(hashes, slices))
    starts = np.flatnonzero(is_run_start(addresses))
    cells = compute_cells(addresses[starts])
    return addresses[starts] >> CELL_BITS, (
        2 * cells + (np.diff(starts, append=len(addresses)) > 1)
    ).astype(np.int32)


def merge_duplicate_entries(
    slices: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Set the duplicate bit on all ``entries`` that share an address, so the first can represent them in its slice.

    Returns the indices of the redundant entries, and the updated entries.
    """
    addresses = (slices << CELL_BITS) + (entries >> 1)
    _, first_indices, inverse, counts = np.unique(
        addresses, return_index=True, return_inverse=True, return_counts=True
    )
    return (
        np.delete(np.arange(len(addresses)), first_indices),
        entries | (counts > 1)[inverse],
    )


def estimate_merged_counts(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge one slice's ``entries`` from all partitions and return each entry's cell and estimated count.

    The estimate is at least 2 for every item that occurs more than once.
    """
    cells, counts = entries >> 1, (entries & 1) + 1
    line_starts = cells >> (DEPTH * _COLUMN_BITS) << _COLUMN_BITS
    estimates = np.full(len(entries), np.iinfo(np.int32).max, np.int32)
    for row in range(DEPTH):
        counter_indices = line_starts + (
            cells >> (row * _COLUMN_BITS) & ((1 << _COLUMN_BITS) - 1)
        )
        counters = np.zeros(1 << (_LINE_BITS + _COLUMN_BITS), np.int32)
        np.add.at(counters, counter_indices, counts)
        np.minimum(estimates, counters[counter_indices], out=estimates)
    return cells, estimates
