"""Suffix array construction over token streams, and detection of token runs shared between streams."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import is_run_start


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions sorted by their first ``depth`` tokens, and the rank of each suffix.

    Suffixes with the same first ``depth`` tokens share a rank and form one interval of the array. Construction uses
    prefix doubling (Manber and Myers, 1993), so the cost does not depend on the length of the repeats.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = np.cumsum(is_run_start(keys[order]))
        if prefix_length >= depth:
            return order, ranks
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[:-step] += ranks[step:]
        prefix_length += step


def count_streams_by_rank(
    order: np.ndarray, ranks: np.ndarray, stream_ids: np.ndarray
) -> np.ndarray:
    """Count the distinct streams for each suffix array rank (1-based), ignoring negative stream ids."""
    valid_suffixes = order[stream_ids[order] >= 0]
    rank_stream_pairs = np.sort(
        (ranks[valid_suffixes] << 32) + stream_ids[valid_suffixes]
    )
    return np.bincount(
        rank_stream_pairs[is_run_start(rank_stream_pairs)] >> 32,
        minlength=ranks.max(initial=0) + 1,
    )


def count_sharing_streams(
    tokens: np.ndarray,
    stream_ids: np.ndarray,
    min_run: int,
    external_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """For each token, return the maximum number of streams sharing a run of ``min_run`` or more tokens that covers it.

    ``stream_ids`` gives the stream of each token; negative ids are not counted. Every stream must end in a unique
    sentinel token.
    Any longer shared run consists of shared runs of length ``min_run``, so sorting to that depth is sufficient.
    ``external_counts`` gives, for the run starting at each token, how many streams outside this input contain it.
    """
    order, ranks = build_suffix_array(tokens, min_run)
    run_counts = (
        count_streams_by_rank(order, ranks, stream_ids)[ranks] + external_counts
    )
    max_counts = run_counts.copy()
    for offset in range(1, min_run):
        np.maximum(max_counts[offset:], run_counts[:-offset], out=max_counts[offset:])
    return max_counts
