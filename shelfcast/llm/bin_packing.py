"""Bin packing over a histogram of item sizes. Runtime depends on the bin capacity, not the number of items."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``count`` identically packed bins. ``runs`` lists each bin's contents as (size, item count) pairs."""

    runs: tuple[tuple[int, int], ...]
    count: int


def pack_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins guaranteed to be part of some optimal packing, and the histogram of the remaining items.

    A set of items dominates another if the other can be partitioned into subsets that each fit in place of
    one of its items. If a set dominates every set that can share a bin with one of its items, that bin can
    be fixed (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
    Removing items only eliminates competing sets, so the same bin is repeated until its items run out.
    """
    items = _SizeMultiset(histogram)
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for size in items.sizes[::-1]:
            while items.counts[size] and (
                dominant := _find_dominant_set(items, size, capacity)
            ):
                fixed_bins.append(items.take_all(dominant))
                changed = True
    return fixed_bins, dict(+items.counts)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin it fits. Identically packed bins are processed together."""
    bins_by_free_space: list[tuple[int, BinGroup]] = []

    def add_bins(free_space: int, runs: tuple, count: int) -> None:
        if count and runs:
            insort(bins_by_free_space, (free_space, BinGroup(runs, count)))

    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins_by_free_space, (size,))
            free_space, bins = (
                bins_by_free_space.pop(best_index)
                if best_index < len(bins_by_free_space)
                else (capacity, BinGroup((), remaining))
            )
            # A bin stays the best fit until it has no room for another item of this size.
            items_per_bin = min(free_space // size, remaining)
            bins_used = min(bins.count, remaining // items_per_bin)
            add_bins(
                free_space - items_per_bin * size,
                (*bins.runs, (size, items_per_bin)),
                bins_used,
            )
            add_bins(free_space, bins.runs, bins.count - bins_used)
            remaining -= items_per_bin * bins_used
    return [bins for _, bins in bins_by_free_space]


class _SizeMultiset:
    """A multiset of item sizes. Lookups skip one item for each entry in ``reserved``."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def _free(
        self, indices: range, reserved: tuple[int, ...], max_per_size: int
    ) -> Iterator[int]:
        for index in indices:
            size = self.sizes[index]
            yield from [size] * min(
                self.counts[size] - reserved.count(size), max_per_size
            )

    def smallest(
        self, count: int, reserved: tuple[int, ...], above: int = 0
    ) -> list[int]:
        return list(
            islice(
                self._free(
                    range(bisect_right(self.sizes, above), len(self.sizes)),
                    reserved,
                    count,
                ),
                count,
            )
        )

    def fit(
        self, count: int, free_space: int, reserved: tuple[int, ...], above: int = 0
    ) -> bool:
        """Return whether some ``count`` items larger than ``above`` fit in ``free_space`` together."""
        smallest = self.smallest(count, reserved, above)
        return len(smallest) == count and sum(smallest) <= free_space

    def largest(self, free_space: int, reserved: tuple[int, ...]) -> int:
        """Return the largest size that fits in ``free_space``, or 0 if none does."""
        return next(
            self._free(range(bisect_right(self.sizes, free_space))[::-1], reserved, 1),
            0,
        )

    def pair_exceeds(
        self, threshold: int, free_space: int, reserved: tuple[int, ...]
    ) -> bool:
        """Return whether some pair of items fits in ``free_space`` with a combined size above ``threshold``."""
        smaller_sizes = self._free(
            range(bisect_right(self.sizes, free_space // 2)), reserved, 1
        )
        return any(
            size + self.largest(free_space - size, (*reserved, size)) > threshold
            for size in smaller_sizes
        )

    def take_all(self, sizes: tuple[int, ...]) -> BinGroup:
        runs = Counter(sizes)
        bin_count = min(
            self.counts[size] // items_per_bin for size, items_per_bin in runs.items()
        )
        for size, items_per_bin in runs.items():
            self.counts[size] -= items_per_bin * bin_count
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinGroup(tuple(sorted(runs.items(), reverse=True)), bin_count)


def _find_dominant_set(
    items: _SizeMultiset, size: int, capacity: int
) -> tuple[int, ...]:
    """Return up to three items, including one of ``size``, that dominate all other packings of its bin, or ``()``."""
    free_space = capacity - size
    second = items.largest(free_space, (size,))
    if not second:
        return (size,)
    if second == free_space:
        return size, second
    if items.fit(3, free_space, (size,)):
        return ()
    if not items.pair_exceeds(second, free_space, (size,)):
        return size, second
    # A competing pair's larger item is at most ``second``, so dominance requires its smaller one to be at most ``third``.
    third = items.largest(free_space - second, (size, second))
    return (
        (size, second, third)
        if third and not items.fit(2, free_space, (size,), above=third)
        else ()
    )
