"""Detect licence notices using a positional inverted index of the templates' rare words.

Words are weighted by their inverse document frequency across the templates, and a match must cover a minimum
fraction of a template's weight. Any match must therefore contain one of the template's few highest-weighted
words, so only those are indexed (prefix filtering). When one occurs in a text, its postings give the candidate
templates and their start positions. Each candidate is verified by comparing the template's other words with
the text at their relative positions and checking its key phrases.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import HashIndex, to_list_array, groups, is_run_start
from shelfcast.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from shelfcast.llm.tasks import Columns, select_id_and_text, map_texts
from shelfcast.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_SCHEMA = """
    doc_id BIGINT, n_words BIGINT, matches ARRAY<STRUCT<template: BIGINT, label: STRING, word: BIGINT, score: DOUBLE>>
"""
_MATCH_DTYPE = np.dtype(
    [
        ("row", np.int64),
        ("word", np.int64),
        ("template", np.int64),
        ("score", np.float64),
    ]
)
_WORD_BATCH_SIZE = 1 << 20


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    min_score: float = 0.6,
    drift: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ordered ``matches`` of ``templates`` in each ``text``, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Each match holds the
    ``template`` index, its ``label``, the ``word`` offset of its first key phrase, and a ``score`` of at least
    ``min_score``: the fraction of the template's weight found within ``drift`` words of the expected positions.

    Null or empty texts have no matches, and long texts are not truncated. Each input row produces one output row,
    even if its id is null or duplicated. All templates that match at the same word are reported.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < min_score <= 1:
        raise BadArgument("min_score must lie between 0 and 1")
    index = TemplateIndex(
        templates, min_score, validate_integer(drift, "drift", at_least=0)
    )

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        matches = index.search(words)
        labels = pa.array([template.label for template in templates], pa.string()).take(
            matches["template"]
        )
        match_structs = pa.StructArray.from_arrays(
            [matches["template"], labels, matches["word"], matches["score"]],
            ["template", "label", "word", "score"],
        )
        offsets = np.searchsorted(matches["row"], np.arange(len(chunk) + 1))
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "matches": to_list_array(match_structs, offsets),
        }

    return map_texts(select_id_and_text(docs), scan_chunk, _SCHEMA)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, NOT_ALPHANUMERIC, lower=True)


def _hash_phrase_words(phrase: str) -> np.ndarray:
    hashes = _tokenize(pa.array([phrase])).hashes()
    if not len(hashes):
        raise BadArgument(f"the template phrase {phrase!r} has no words")
    return hashes


@dataclass(frozen=True)
class _CompiledTemplate:
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[np.ndarray]

    def rare_places(self, min_score: float) -> np.ndarray:
        """Return the offsets of the smallest set of words of which at least one must match to reach ``min_score``."""
        rarest_first = np.argsort(-self.weights, kind="stable")
        cumulative_weight = np.cumsum(self.weights[rarest_first]) / self.weights.sum()
        return rarest_first[
            : np.searchsorted(cumulative_weight, 1 - min_score + 1e-9) + 1
        ]


class TemplateIndex:
    """An inverted index from each rare word to its postings of (template index, word offset)."""

    def __init__(
        self, templates: Sequence[Template], min_score: float, drift: int
    ) -> None:
        self._min_score, self._drift = min_score, drift
        hashed_texts = [_hash_phrase_words(template.text) for template in templates]
        doc_frequencies = Counter(word for words in hashed_texts for word in set(words))
        self._templates = [
            _CompiledTemplate(
                words,
                np.array(
                    [
                        math.log(1 + len(hashed_texts) / doc_frequencies[word])
                        for word in words
                    ]
                ),
                [_hash_phrase_words(phrase) for phrase in template.key_phrases]
                or [words],
            )
            for template, words in zip(templates, hashed_texts, strict=True)
        ]
        self._postings: dict[np.uint64, list[tuple[int, int]]] = {}
        for template_id, template in enumerate(self._templates):
            for word_offset in template.rare_places(min_score):
                self._postings.setdefault(template.words[word_offset], []).append(
                    (template_id, word_offset)
                )
        self._rare_words = HashIndex(np.array(list(self._postings), np.uint64))

    def search(self, words: TokenizedTexts) -> np.ndarray:
        """Return all matches in a batch of texts, ordered by row, word and template."""
        hashes = words.hashes()
        match_batches = [np.zeros(0, _MATCH_DTYPE)]
        for template_id, word_offset, positions in self._hits(hashes):
            batch_size = _WORD_BATCH_SIZE // len(self._templates[template_id].words) + 1
            for start in range(0, len(positions), batch_size):
                match_batches.append(
                    self._verify(
                        template_id,
                        word_offset,
                        positions[start : start + batch_size],
                        words,
                        hashes,
                    )
                )
        # A notice matches once per rare word, so deduplicate and keep the highest-scoring alignment.
        matches_desc = np.sort(np.concatenate(match_batches))[::-1]
        return matches_desc[
            is_run_start(
                matches_desc["row"], matches_desc["word"], matches_desc["template"]
            )
        ][::-1].copy()

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        positions, rare_word_ids = self._rare_words.find(hashes)
        for rare_word_id, occurrences in groups(rare_word_ids):
            for template_id, word_offset in self._postings[
                self._rare_words.hashes[rare_word_id]
            ]:
                yield template_id, word_offset, positions[occurrences]

    def _verify(
        self,
        template_id: int,
        word_offset: int,
        positions: np.ndarray,
        words: TokenizedTexts,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Return the matches of one template, aligning its word at ``word_offset`` with each of ``positions``."""
        template = self._templates[template_id]
        drift = self._drift
        rows = np.searchsorted(words.offsets, positions, side="right") - 1
        window_positions = (positions - word_offset)[:, None] + np.arange(
            -drift, len(template.words) + drift
        )
        in_bounds = (window_positions >= words.offsets[rows, None]) & (
            window_positions < words.offsets[rows + 1, None]
        )
        windows = np.where(in_bounds, hashes.take(window_positions, mode="clip"), 0)

        is_present = (
            sliding_window_view(windows, len(template.words), axis=1) == template.words
        ).any(axis=1)
        scores = 1 - ~is_present @ template.weights / template.weights.sum()
        candidates = np.flatnonzero(scores >= self._min_score)
        phrase_starts = [
            (
                sliding_window_view(windows[candidates], len(phrase), axis=1) == phrase
            ).all(axis=2)
            for phrase in template.key_phrases
        ]
        has_all_phrases = np.logical_and.reduce(
            [starts.any(axis=1) for starts in phrase_starts]
        )
        match_indices, phrase_offsets = np.nonzero(
            phrase_starts[0] & has_all_phrases[:, None]
        )
        match_indices = candidates[match_indices]

        matches = np.empty(len(match_indices), _MATCH_DTYPE)
        matches["row"], matches["template"], matches["score"] = (
            rows[match_indices],
            template_id,
            scores[match_indices],
        )
        matches["word"] = (
            window_positions[match_indices, phrase_offsets]
            - words.offsets[rows[match_indices]]
        )
        return matches
