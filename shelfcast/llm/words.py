"""Represent the words and n-grams of a batch of texts as arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Hashing this many words at a time keeps the intermediate arrays in the CPU cache.
_BLOCK_SIZE = 1 << 15
_LANE_BYTES = 8
_LONG_WORD_BYTES = 8 * _LANE_BYTES
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash byte ranges of ``data``, eight bytes at a time. Eight bytes of padding must follow the last range."""
    hashes = np.empty(len(starts), np.uint64)
    for block in _blocks(len(starts)):
        hashes[block] = _hash_block(data, starts[block], lengths[block], seed)
    return hashes


def _blocks(count: int) -> list[slice]:
    return [slice(start, start + _BLOCK_SIZE) for start in range(0, count, _BLOCK_SIZE)]


def _hash_block(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    lanes = np.ndarray((len(data) - _LANE_BYTES + 1,), "<u8", data, strides=(1,))
    seeds_by_length = mix64(
        np.arange(1, _LONG_WORD_BYTES + 2, dtype=np.uint64) + np.uint64(seed << 32)
    )
    hashes = mix64(
        seeds_by_length.take(lengths, mode="clip")
        ^ (lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    active_indices = np.flatnonzero(lengths > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        remaining = lengths[active_indices] - offset
        hashes[active_indices] = chain(
            hashes[active_indices],
            lanes[starts[active_indices] + offset]
            & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
        )
        active_indices = active_indices[remaining > _LANE_BYTES]
    for i in active_indices:
        hashes[i] = xxhash.xxh3_64_intdigest(
            data[starts[i] : starts[i] + lengths[i]], seed
        )
    return hashes


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes that starts at each position, zero-padding at the end."""
    windows = np.empty_like(hashes)
    for block in _blocks(len(hashes)):
        windows[block] = _sliding_hashes_by_doubling(
            hashes[block.start : block.stop + width], width
        )[:_BLOCK_SIZE]
    return windows


def _sliding_hashes_by_doubling(hashes: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return hashes
    step = width - 1 if width % 2 else width // 2
    head = _sliding_hashes_by_doubling(hashes, step)
    tail = np.zeros_like(hashes)
    tail[: max(len(hashes) - step, 0)] = (hashes if width % 2 else head)[step:]
    return chain(head, tail)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Split on runs of ``separators``, which must include the space. ``lower`` lowercases ASCII letters only."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"")
        data = b" ".join([*raw_texts.to_pylist(), b" " * _LANE_BYTES])
        if lower:
            data = data.lower()
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))),
            np.bool_,
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets(pc.binary_length(raw_texts).to_numpy() + 1)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_run_ids(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts, seed)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))
