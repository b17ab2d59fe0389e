"""Exact top-k retrieval within one shard using vectorized block-max WAND (Ding and Suel, 2011).

A shard's documents are split into *blocks*, and each posting list stores its maximum score per block. If a query's
block maxima sum to less than its *threshold* (the current k-th best score), the block is skipped without reading
any postings.

In the remaining blocks, the query's short (*leading*) lists are scanned in full. For its long lists, which hold
most of the postings but contribute little to the score, only the maximum per pair of documents is read. A document
is a pivot if its score from the leading lists plus the long lists' maxima reaches the threshold, and the long lists
are only probed at pivots. Pivots are scored highest upper bound first, so the threshold rises early and prunes the
rest. Unlike the textbook algorithm, this checks a block for a batch of queries in one array operation instead of
advancing one cursor at a time; the pruning condition and the results are the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from shelfcast.llm.arrays import (
    RaggedArray,
    is_run_start,
    counts_to_offsets,
    counts_to_run_ids,
    reduce_runs,
)

_BLOCKS_PER_SHARD = 16
_MIN_BLOCK_SIZE = 64
# Upper bounds get looser with every query term, so each maximum within a block covers very few documents.
_PAIR = 2
# A list is long if it covers more than 1/_LONG_LIST of the block's documents and has over _SHORT_LIST postings.
_LONG_LIST = 4
_SHORT_LIST = 8
# Maximum number of postings and upper bounds in a query batch, excluding those of its last query.
_BATCH_VALUES = 1 << 19


@dataclass
class TopK:
    """Running top-k results and search statistics for one query. Ties are broken by smallest document id."""

    k: int
    # Minimum score needed to enter the top k; always positive.
    threshold: float = np.finfo(np.float64).tiny
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    shards_read: int = 0
    shards_skipped: int = 0
    blocks_read: int = 0
    blocks_skipped: int = 0
    scored: int = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.scored += len(scores)
        is_candidate = scores >= self.threshold
        if is_candidate.any():
            doc_ids = np.concatenate([self.doc_ids, doc_ids[is_candidate]])
            scores = np.concatenate([self.scores, scores[is_candidate]])
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.scores[-1]


def can_improve(
    max_scores: np.ndarray,
    list_ids: np.ndarray,
    query_sizes: np.ndarray,
    top_ks: Sequence[TopK],
) -> np.ndarray:
    """Return whether each query's summed ``max_scores`` reach its threshold. Ties count, as a smaller id could win."""
    return reduce_runs(
        np.add, max_scores.take(list_ids), counts_to_offsets(query_sizes)
    ) >= [top_k.threshold for top_k in top_ks]


def select_queries(
    mask: np.ndarray,
    list_ids: np.ndarray,
    query_sizes: np.ndarray,
    top_ks: Sequence[TopK],
) -> tuple[np.ndarray, np.ndarray, list[TopK]]:
    indices = np.flatnonzero(mask)
    return (
        RaggedArray(list_ids, query_sizes).take(indices),
        query_sizes[indices],
        [top_ks[i] for i in indices],
    )


class ShardSearcher:
    """Block-max WAND search over the posting lists of one shard.

    Posting list ``i`` has ``list_sizes[i]`` entries, given by ``places`` (ascending indices into ``doc_ids``) and
    the term's ``scores``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        list_sizes: np.ndarray,
        places: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        block_size = max(-(-len(doc_ids) // _BLOCKS_PER_SHARD), _MIN_BLOCK_SIZE)
        self._block_docs = np.split(
            doc_ids, range(block_size, len(doc_ids), block_size)
        )
        self._list_count = len(list_sizes)
        # A segment is the part of one posting list that falls within one block.
        list_ids, (block_ids, places) = counts_to_run_ids(list_sizes), np.divmod(
            places, block_size
        )
        starts = np.flatnonzero(is_run_start(list_ids, block_ids))
        self._lists = list_ids[starts]
        self._blocks = block_ids[starts]
        self._sizes = np.diff(starts, append=len(places))
        self._maxima = np.maximum.reduceat(scores, starts)
        self._places, self._scores = RaggedArray(places, self._sizes), RaggedArray(
            scores, self._sizes
        )

    def search(
        self, list_ids: np.ndarray, query_sizes: np.ndarray, top_ks: Sequence[TopK]
    ) -> None:
        """Update ``top_ks`` with this shard's candidates. Query ``i`` uses the next ``query_sizes[i]`` list ids."""
        blocks_read = np.zeros(len(top_ks), np.int64)
        # Visit the blocks with the highest maxima first, since they raise the thresholds the most.
        for block_id in np.argsort(-np.bincount(self._blocks, self._maxima)):
            doc_ids = self._block_docs[block_id]
            segments = np.flatnonzero(self._blocks == block_id)
            should_read = can_improve(
                self._by_list(self._maxima, segments), list_ids, query_sizes, top_ks
            )
            blocks_read += should_read
            if should_read.any():
                postings = self._places.take(segments), self._scores.take(segments)
                searcher = _BlockSearcher(
                    doc_ids, self._by_list(self._sizes, segments), *postings
                )
                searcher.search(
                    *select_queries(should_read, list_ids, query_sizes, top_ks)
                )
        for top_k, num_read in zip(top_ks, blocks_read.tolist(), strict=True):
            top_k.blocks_read += num_read
            top_k.blocks_skipped += len(self._block_docs) - num_read

    def _by_list(self, values: np.ndarray, segments: np.ndarray) -> np.ndarray:
        values_by_list = np.zeros(self._list_count, values.dtype)
        values_by_list[self._lists[segments]] = values[segments]
        return values_by_list


class _BlockSearcher:
    """Finds and scores the pivots of one block. Takes posting lists in the same format as :class:`ShardSearcher`."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        list_sizes: np.ndarray,
        places: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        # Assign documents to slots in a matrix with one column per pair, so the pair maxima broadcast over its rows.
        num_pairs = -(-len(doc_ids) // _PAIR)
        slots = (
            np.arange(_PAIR * num_pairs, dtype=np.min_scalar_type(_PAIR * num_pairs))
            .reshape(_PAIR, num_pairs)
            .T.ravel()
        )
        self._doc_ids = np.zeros(len(slots), np.int64)
        self._doc_ids[slots[: len(doc_ids)]] = doc_ids
        self._spare_slots = slots[len(doc_ids) :].astype(np.int64)
        self._slots = RaggedArray(slots.take(places), list_sizes)
        self._scores = RaggedArray(scores, list_sizes)

        # Store long lists densely by document, so that probing one at a pivot is a single lookup.
        is_long = list_sizes > max(len(doc_ids) // _LONG_LIST, _SHORT_LIST)
        long_lists = np.flatnonzero(is_long)
        long_lists = long_lists[np.argsort(-list_sizes[long_lists])]
        self._leading_sizes = np.where(is_long, 0, list_sizes)
        self._long_number = np.full(len(list_sizes), -1)
        self._long_number[long_lists] = np.arange(len(long_lists))
        self._long_scores = np.zeros((len(slots), len(long_lists)))
        self._long_scores[
            self._slots.take(long_lists), counts_to_run_ids(list_sizes[long_lists])
        ] = self._scores.take(long_lists)
        self._pair_maxima = _round_up_to_float32(
            self._long_scores.reshape(_PAIR, num_pairs, len(long_lists)).max(axis=0)
        )

    def search(
        self, list_ids: np.ndarray, query_sizes: np.ndarray, top_ks: Sequence[TopK]
    ) -> None:
        offsets = counts_to_offsets(query_sizes)
        value_counts = reduce_runs(
            np.add, self._leading_sizes.take(list_ids), offsets
        ) + sum(self._long_scores.shape)
        batch_starts = np.flatnonzero(
            is_run_start(counts_to_offsets(value_counts)[:-1] // _BATCH_VALUES)
        )
        for start, stop in pairwise([*batch_starts, len(top_ks)]):
            self._search_batch(
                list_ids[offsets[start] : offsets[stop]],
                query_sizes[start:stop],
                top_ks[start:stop],
            )

    def _search_batch(
        self, list_ids: np.ndarray, query_sizes: np.ndarray, top_ks: Sequence[TopK]
    ) -> None:
        num_slots, num_long_lists = self._long_scores.shape
        # Leading lists map to index -1, so they land in an extra column that is then dropped.
        is_queried = np.zeros((len(top_ks), num_long_lists + 1), np.bool_)
        is_queried[counts_to_run_ids(query_sizes), self._long_number.take(list_ids)] = (
            True
        )
        is_queried = is_queried[:, :-1]
        long_bounds = is_queried.astype(np.float32) @ self._pair_maxima.T

        sizes = self._leading_sizes.take(list_ids)
        leading_lists = list_ids[sizes > 0]
        posting_counts = reduce_runs(np.add, sizes, counts_to_offsets(query_sizes))
        flat_indices = np.repeat(
            np.arange(len(top_ks)) * num_slots, posting_counts
        ) + self._slots.take(leading_lists)
        leading_scores = np.bincount(
            flat_indices, self._scores.take(leading_lists), len(top_ks) * num_slots
        ).reshape(len(top_ks), num_slots)
        bounds = (
            leading_scores.reshape(len(top_ks), _PAIR, -1) + long_bounds[:, None]
        ).reshape(leading_scores.shape)
        bounds[:, self._spare_slots] = 0
        for query in np.flatnonzero(
            bounds.max(axis=1) >= [top_k.threshold for top_k in top_ks]
        ):
            self._score_pivots(
                leading_scores[query],
                is_queried[query].nonzero()[0],
                bounds[query],
                top_ks[query],
            )

    def _score_pivots(
        self,
        leading_scores: np.ndarray,
        long_indices: np.ndarray,
        bounds: np.ndarray,
        top_k: TopK,
    ) -> None:
        pivots = (bounds >= top_k.threshold).nonzero()[0]
        batch_size = 2 * top_k.k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            long_scores = self._long_scores.take(
                np.add.outer(batch * self._long_scores.shape[1], long_indices)
            ).sum(axis=1)
            top_k.offer(self._doc_ids[batch], leading_scores[batch] + long_scores)
            pivots = pivots[bounds[pivots] >= top_k.threshold]
            batch_size = 4 * batch_size


def _round_up_to_float32(max_scores: np.ndarray) -> np.ndarray:
    """Round up to float32 multiples of a power of two large enough that every sum within a row is exact."""
    unit = 2.0 ** (np.frexp(max_scores.sum(axis=1).max(initial=0))[1] - 23)
    max_scores /= unit
    return np.ceil(max_scores, out=max_scores).astype(np.float32) * np.float32(unit)
