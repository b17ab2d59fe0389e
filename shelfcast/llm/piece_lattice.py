"""Sum over all segmentations of texts into the pieces of a fixed vocabulary, using the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import counts_to_offsets, concat_ranges


class PieceTrie:
    """A trie of reversed ``pieces`` for finding those that end at a given byte. Every single byte must be a piece."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.size = len(pieces)
        transitions, piece_id_by_state = {}, {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_id_by_state[state] = piece_id
        self._inside_a_piece = np.zeros(1 << 16, np.bool_)
        self._inside_a_piece[
            [
                first << 8 | second
                for piece in pieces
                for first, second in pairwise(piece)
            ]
        ] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[list(piece_id_by_state)] = list(piece_id_by_state.values())

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independent spans, returning the spans and each text's offset into them.

        Each text is prefixed with a space and split between any two adjacent bytes that no piece contains as a pair.
        No piece crosses such a boundary, so a text's probability is exactly the product of its spans' probabilities.
        Most spans are words and recur frequently.
        """
        binary_texts = texts.cast(pa.large_binary())
        data = b" ".join([b"", *binary_texts.to_pylist()])
        byte_values = np.frombuffer(data, np.uint8)
        text_starts = counts_to_offsets(pc.binary_length(binary_texts).to_numpy() + 1)
        is_boundary = np.ones(len(byte_values) + 1, np.bool_)
        is_boundary[1:-1] = ~self._inside_a_piece[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_starts)

    def matches(
        self, data: np.ndarray, end_positions: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, yield the indices into ``end_positions`` where a piece that long ends, and its id.

        ``max_lengths`` limits the piece length at each end position.
        """
        active = np.arange(len(end_positions))
        states = np.zeros(len(end_positions), np.int64)
        for lookback in count():
            states = (
                self._steps.get_indexer(
                    states << 8 | data[end_positions[active] - lookback]
                )
                + 1
            )
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            yield active[matched], piece_ids[matched]
            extendable = np.flatnonzero(
                (states > 0) & (max_lengths[active] > lookback + 1)
            )
            if not len(extendable):
                return
            active = active[extendable]
            states = states[extendable]


class Lattice:
    """A graph whose paths are the segmentations of a batch of non-empty spans.

    Node ``n`` is the position after the nth byte of the concatenated spans, and node 0 is their shared start. Each edge
    is a piece. Nodes at the same depth in their spans form a level, which is computed in one vectorised step.
    """

    def __init__(self, trie: PieceTrie, spans: pa.Array) -> None:
        span_lengths = pc.binary_length(spans).to_numpy()
        data = np.frombuffer(b"".join(spans.to_numpy(zero_copy_only=False)), np.uint8)
        depths = concat_ranges(np.ones(len(span_lengths), np.int64), span_lengths)
        end_positions = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        depths = depths[end_positions]

        ends, piece_ids = zip(*trie.matches(data, end_positions, depths), strict=True)
        starts = [
            np.where(
                depths[matched] > lookback + 1, end_positions[matched] - lookback, 0
            )
            for lookback, matched in enumerate(ends)
        ]
        ends = np.concatenate(ends)
        order = np.argsort(ends, kind="stable")
        self._piece_count = trie.size
        self._nodes = end_positions + 1
        self._finals = np.cumsum(span_lengths)
        self._starts = np.concatenate(starts)[order]
        self._pieces = np.concatenate(piece_ids)[order]
        self._edge_offsets = counts_to_offsets(np.bincount(ends))
        self._level_offsets = np.cumsum(np.bincount(depths))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each span's log-likelihood, marginalised over segmentations, for each row of ``log_probabilities``."""
        return self._forward(log_probabilities)[:, self._finals]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, treating ``weights`` as span frequencies.

        The backward pass propagates each weight from the end of its span, splitting it among a node's incoming edges
        in proportion to their contribution to the forward sum.
        """
        (forward,) = self._forward(log_probabilities[None])
        ends = np.repeat(self._nodes, np.diff(self._edge_offsets))
        edge_counts = np.exp(
            forward[self._starts] + log_probabilities[self._pieces] - forward[ends]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._finals] = weights
        for stop, start in pairwise(self._edge_offsets[self._level_offsets][::-1]):
            edge_counts[start:stop] *= node_counts[ends[start:stop]]
            node_counts[self._starts[start:stop]] += edge_counts[start:stop]
        return np.bincount(self._pieces, edge_counts, self._piece_count)

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(log_probabilities), len(self._nodes) + 1))
        for start, stop in pairwise(self._level_offsets):
            edges = slice(self._edge_offsets[start], self._edge_offsets[stop])
            path_scores = forward.take(
                self._starts[edges], axis=1
            ) + log_probabilities.take(self._pieces[edges], axis=1)
            node_offsets = self._edge_offsets[start:stop] - edges.start
            forward[:, self._nodes[start:stop]] = np.logaddexp.reduceat(
                path_scores, node_offsets, axis=1
            )
        return forward
