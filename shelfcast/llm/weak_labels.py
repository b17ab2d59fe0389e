"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy without ground truth."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import is_run_start, counts_to_offsets, reduce_runs
from shelfcast.llm.linear import sigmoid
from shelfcast.llm.words import TokenizedTexts, sliding_hashes

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Character class bit flags. Bytes of non-ASCII characters are treated as lowercase letters.
LOWER = 1
UPPER = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
_CHAR_CLASS_BY_CHAR = {
    **dict.fromkeys(map(chr, range(128)), SYMBOL),
    **dict.fromkeys(string.whitespace, 0),
    **dict.fromkeys(string.ascii_lowercase, LOWER),
    **dict.fromkeys(string.ascii_uppercase, UPPER),
    **dict.fromkeys(string.digits, DIGIT),
    **dict.fromkeys(".,;:!?'\"()-", PUNCTUATION),
}
_CHAR_CLASS_TABLE = bytes(
    _CHAR_CLASS_BY_CHAR.get(chr(code), LOWER) for code in range(256)
)
_MAX_STEPS = 10_000


class WordFeatures:
    """Lazily computed word-level features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts.of(texts)
        self.rows = self.words.texts()
        self.hashes = self.words.hashes()
        self.lengths = self.words.ends - self.words.starts
        self._byte_kinds = np.frombuffer(
            self.words.data.translate(_CHAR_CLASS_TABLE), np.uint8
        )

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which ``mask`` is true."""
        return np.diff(counts_to_offsets(mask)[self.words.offsets]) / np.maximum(
            self.words.counts, 1
        )

    @cached_property
    def kinds(self) -> np.ndarray:
        """Bitmask of the character classes in each word."""
        return np.bitwise_or.reduceat(self._byte_kinds, self.words.starts)

    @cached_property
    def piled_up(self) -> np.ndarray:
        """Mask of words that end in a repeated punctuation mark or symbol."""
        data = np.frombuffer(self.words.data, np.uint8)
        ends = self.words.ends
        return (self._byte_kinds[ends - 1] >= PUNCTUATION) & (
            data[ends - 1] == data[ends - 2]
        )

    @cached_property
    def stuttered(self) -> np.ndarray:
        """Mask of words that repeat the previous word."""
        return ~is_run_start(self.rows, self.hashes)

    @cached_property
    def echoed(self) -> np.ndarray:
        """Mask with one true entry per duplicate word trigram in each text, not aligned with the trigram's position."""
        starts = self.words.window_starts(3)
        is_duplicate = np.zeros(len(self.rows), np.bool_)
        is_duplicate[starts] = ~is_run_start(
            _sort_hashes_within_rows(
                self.rows[starts], sliding_hashes(self.hashes, 3)[starts]
            )
        )
        return is_duplicate

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct word count and the count of its most frequent word."""
        run_starts = np.flatnonzero(
            is_run_start(_sort_hashes_within_rows(self.rows, self.hashes))
        )
        offsets = np.searchsorted(run_starts, self.words.offsets)
        return np.diff(offsets), reduce_runs(
            np.maximum, np.diff(run_starts, append=len(self.rows)), offsets
        )


def _sort_hashes_within_rows(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.sort((rows << 40) + (hashes >> np.uint64(24)).view(np.int64))


@dataclass(frozen=True)
class LabellingFunction:
    """Votes by thresholding ``measure`` (higher is worse). Abstains between the thresholds and below ``min_words`` words."""

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    good_below: float
    junk_above: float
    min_words: int

    def votes(self, features: WordFeatures) -> np.ndarray:
        scores = self.measure(features)
        conditions = [
            features.words.counts < self.min_words,
            scores < self.good_below,
            scores > self.junk_above,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN).astype(np.int8)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols",
        lambda features: features.share(features.kinds >= SYMBOL),
        0.05,
        0.25,
        12,
    ),
    LabellingFunction(
        "no letters",
        lambda features: features.share(features.kinds & (LOWER | UPPER) == 0),
        0.1,
        0.3,
        20,
    ),
    LabellingFunction(
        "capitals",
        lambda features: features.share(features.kinds & (LOWER | UPPER) == UPPER),
        0.1,
        0.3,
        12,
    ),
    LabellingFunction(
        "piled-up marks",
        lambda features: features.share(features.piled_up),
        0.05,
        0.25,
        4,
    ),
    LabellingFunction(
        "unlike prose",
        lambda features: features.share(features.kinds & (LOWER | SYMBOL) != LOWER),
        0.15,
        0.35,
        20,
    ),
    LabellingFunction(
        "stutter", lambda features: features.share(features.stuttered), 0.05, 0.3, 12
    ),
    LabellingFunction(
        "echo", lambda features: features.share(features.echoed), 0.2, 0.7, 20
    ),
    LabellingFunction(
        "one word",
        lambda features: features.vocabulary[1] / np.maximum(features.words.counts, 1),
        0.15,
        0.3,
        20,
    ),
    LabellingFunction(
        "few words",
        lambda features: np.sqrt(features.words.counts)
        / np.maximum(features.vocabulary[0], 1),
        0.3,
        0.7,
        20,
    ),
)


def apply_labelling_functions(
    features: WordFeatures, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.votes(features) for lf in labelling_functions])


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labelling function's accuracy when voting on good and junk texts.

    Votes are assumed to be conditionally independent given the true label (Dawid and Skene, 1979). A function that
    detects only one type of junk has high accuracy on good texts and low accuracy on junk, so its junk votes
    get a high weight and its good votes a low weight.
    """

    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximization on the distinct vote ``patterns`` and their text ``counts``.

        Pseudocounts in favor of each labelling function prevent label switching and keep the estimates
        defined when there is no junk or the input is empty.
        """
        voted_good = patterns == GOOD
        voted_junk = patterns == JUNK
        has_vote = patterns != ABSTAIN
        p_good = np.where(voted_junk.any(axis=1), 0.2, 1.0)
        for _ in range(_MAX_STEPS):
            good_counts = counts * p_good
            junk_counts = counts * (1 - p_good)
            model = cls(
                (good_counts.sum() + 3) / (counts.sum() + 4),
                (good_counts @ voted_good + 3.8) / (good_counts @ has_vote + 4),
                (junk_counts @ voted_junk + 2) / (junk_counts @ has_vote + 4),
            )
            previous_p_good = p_good
            p_good = model.posterior(patterns)
            if np.allclose(previous_p_good, p_good, rtol=0, atol=1e-6):
                return model
        raise RuntimeError(f"the label model did not settle in {_MAX_STEPS} steps")

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of ``votes``."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_junk))
        junk_weights = np.log(self.right_on_junk / (1 - self.right_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )
