"""Byte-pair encoding (BPE) as a lazily determinized finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The merges therefore define
a nondeterministic transducer: it traverses the vocabulary trie, may end a token wherever one is complete
and compatible with the previous token, and has exactly one accepting path for any input.

A deterministic state is the set of active paths, each with the tokens it has not yet emitted. Tokens on which
all paths agree are emitted immediately, so the transducer lags only a few tokens behind its input and runs in
linear time on pieces of any length. There are far too many states to enumerate, so each transition is
computed and cached on first use.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

from shelfcast.llm.token_ids import ID_BYTES, pack_ids

# Packed IDs of a path's pending (complete but not yet emitted) tokens, and the bytes of its current partial token.
Path = tuple[bytes, bytes]


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply reference BPE: repeatedly merge the leftmost adjacent pair with the lowest rank."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pair_ranks = [ranks.get(piece[i : i + 2], math.inf) for i in range(len(piece) - 1)]
    while (min_rank := min(pair_ranks, default=math.inf)) < math.inf:
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pair_ranks[i]
        for j in range(max(i - 1, 0), min(i + 1, len(pair_ranks))):
            pair_ranks[j] = ranks.get(parts[j] + parts[j + 1], math.inf)
    return parts


class Transducer:
    """Encodes pieces of text using the merge ``ranks``. The transition cache is cleared at ``max_transitions`` entries."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 300_000
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._ids = {token: pack_ids([rank]) for token, rank in ranks.items()}
        self._tokens = {token_id: token for token, token_id in self._ids.items()}
        self._inner_nodes = {
            node: node
            for token in ranks
            for node in (token[:end] for end in range(len(token)))
        }
        self._may_follow = lru_cache(maxsize=1 << 16)(self._stay_apart)
        # To save memory, each state's paths are flattened into one tuple and identical ID sequences are interned.
        self._states: list[tuple[bytes, ...]] = []
        self._runs: dict[bytes, bytes] = {}
        self._numbers: dict[bytes, int] = {}
        self._transitions: dict[int, tuple[bytes, int]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the packed token IDs of ``piece``. A piece that is in the vocabulary encodes to that single token."""
        if piece in self._ids:
            return self._ids[piece]
        emitted, pending = self.run(piece)
        return emitted + pending

    def run(self, piece: bytes) -> tuple[bytes, bytes]:
        """Return the emitted IDs, which further input cannot change, and the pending IDs to flush if the input ends."""
        transitions = self._transitions
        state = 0
        emitted = bytearray()
        for byte in piece:
            output, state = transitions.get(state << 8 | byte) or self._determinise(
                state, byte
            )
            emitted += output
        return bytes(emitted), self._states[state][-2]

    def _forget(self) -> None:
        for table in (self._states, self._runs, self._numbers, self._transitions):
            table.clear()
        self._state([(b"", b"")])

    def _state(self, paths: Sequence[Path], emitted_bytes: int = 0) -> int:
        """Get or create the state ID for ``paths``. The last path has just completed a token and determines the others."""
        state_id = self._numbers.setdefault(
            paths[-1][0][emitted_bytes:], len(self._states)
        )
        if state_id == len(self._states):
            self._states.append(
                tuple(
                    part
                    for pending, node in paths
                    for part in (self._shared(pending[emitted_bytes:]), node)
                )
            )
        return state_id

    def _shared(self, ids: bytes) -> bytes:
        return self._runs.setdefault(ids, ids)

    def _stay_apart(self, previous_id: bytes, token: bytes) -> bool:
        pair = [self._tokens[previous_id], token] if previous_id else [token]
        return merge_bytes(b"".join(pair), self._ranks) == pair

    def _determinise(self, state: int, byte: int) -> tuple[bytes, int]:
        previous_paths = list(zip(self._states[state][0::2], self._states[state][1::2]))
        symbol = bytes([byte])
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state(previous_paths)

        paths, completed_ids = [], b""
        for pending, node in previous_paths:
            node += symbol
            if node in self._inner_nodes:
                paths.append((pending, self._inner_nodes[node]))
            if (
                not completed_ids
                and node in self._ids
                and self._may_follow(pending[-ID_BYTES:], node)
            ):
                completed_ids = pending + self._ids[node]
        paths.append((completed_ids, b""))

        # Input after a token boundary shared by all paths is encoded independently of the input before it.
        common_prefix = completed_ids
        for pending, _ in paths:
            while not pending.startswith(common_prefix):
                common_prefix = common_prefix[:-ID_BYTES]
        transition = self._transitions[state << 8 | byte] = self._shared(
            common_prefix
        ), self._state(paths, len(common_prefix))
        return transition
