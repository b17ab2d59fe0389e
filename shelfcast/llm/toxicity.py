"""Estimate the severity of abusive language in a text, using ordinal regression on words and word stems.

Spark computes the document frequency of every word and stem in the labelled sample and selects those significantly
associated with toxic documents as *markers*. A cumulative-link model then fits one weight per marker, shared
across all the ordered thresholds between grades.

Each text is scored by its most toxic passage: its features are the marker counts in its highest-scoring sliding
window of words. As a result, clean text outside that window does not dilute the score, and isolated markers that
are far apart in a long text do not accumulate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.llm.arrays import (
    HashIndex,
    to_list_array,
    is_run_start,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from shelfcast.llm.linear import SparseRows
from shelfcast.llm.ordinal import OrdinalModel
from shelfcast.llm.tasks import (
    Columns,
    flat,
    select_id_and_text,
    filter_texts,
    list_sizes,
    map_texts,
)
from shelfcast.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, hash_ranges
from shelfcast.operators.skew import broadcast_if_small
from shelfcast.sources.scratch import materialize

_STEM_BYTES = (4, 5, 6)
# Minimum lift (rate in toxic documents over rate in clean ones) and minimum G statistic for a marker.
_MIN_LIFT, _MIN_EVIDENCE = 3, 12
_L2_PENALTY = 0.1
# A marker is considered abusive on its own if at least this fraction of its occurrences is in toxic documents.
_ABUSIVE_THRESHOLD = 0.9
# Window selection depends on the weights, so selection and fitting alternate for this many rounds.
_NUM_FIT_ROUNDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts from grade 0 (clean) up to the highest grade it was fitted on.

    Null or empty texts have no markers, and long texts are not truncated. Each row is scored independently, even if
    its ID is null or duplicated, and other columns are ignored. A model fitted without toxic examples, or on an
    empty table, flags nothing as toxic.
    """

    markers: HashIndex
    ordinal: OrdinalModel
    window_words: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        split_flags_into: int = 1,
        training_rows: int = 40_000,
        window_words: int = 150,
    ) -> ToxicityModel:
        """Fit on at most ``training_rows`` rows of ``labels_df`` (``doc_id``, ``grade``), joined to ``docs_df`` for the text.

        Labels with a null ID or a null or negative grade are ignored. Texts are deduplicated, keeping the highest grade.
        If the labels are binary (0 or 1), the flagged documents are ranked by the amount of abusive language in their
        worst window and binned by quantile into ``split_flags_into`` grades. Ties get the lower grade.
        """
        int_params = {
            "split_flags_into": split_flags_into,
            "training_rows": training_rows,
            "window_words": window_words,
        }
        for name, value in int_params.items():
            validate_integer(value, name, at_least=1)
        sampled_labels_df = (
            labels_df.selectExpr("CAST(doc_id AS BIGINT)", "CAST(grade AS INT)")
            .filter("doc_id IS NOT NULL AND grade >= 0")
            .orderBy(F.xxhash64("doc_id"), F.desc("grade"))
            .limit(training_rows)
        )
        labelled_df = select_id_and_text(docs_df).join(
            broadcast_if_small(sampled_labels_df, training_rows), "doc_id"
        )
        sample_df = materialize(
            labelled_df.groupBy("text").agg(F.max("grade").alias("grade"))
        )
        markers = _find_markers(sample_df)

        def extract_features(chunk: pa.RecordBatch) -> Columns:
            matches = _MarkerMatches.of(chunk["text"], markers)
            word_indices, marker_ids = (
                to_list_array(values.astype(np.int32), matches.offsets)
                for values in (matches.words, matches.markers)
            )
            return {
                "grade": chunk["grade"],
                "length": matches.lengths,
                "words": word_indices,
                "markers": marker_ids,
            }

        table = map_texts(
            sample_df,
            extract_features,
            "grade INT, length BIGINT, words ARRAY<INT>, markers ARRAY<INT>",
        ).toArrow()
        grades = table["grade"].to_numpy()
        lengths = table["length"].to_numpy()
        matches = _MarkerMatches(
            counts_to_offsets(list_sizes(table["words"])),
            flat(table["words"]),
            flat(table["markers"]),
            lengths,
        )
        max_grade = grades.max(initial=1)
        weights = np.ones(len(markers))
        if max_grade == 1:
            max_grade = split_flags_into
            grades = grade_by_quantile(
                grades,
                _max_abusive_markers_per_window(
                    matches, len(markers), grades, window_words
                ),
                max_grade,
            )
        for _ in range(_NUM_FIT_ROUNDS):
            windows = matches.worst_windows(weights, window_words)
            ordinal = OrdinalModel.fit(
                windows, len(markers), grades, max_grade, _L2_PENALTY
            )
            weights = ordinal.weights
        return cls(markers, ordinal, window_words)

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        windows = _MarkerMatches.of(texts, self.markers).worst_windows(
            self.ordinal.weights, self.window_words
        )
        return self.ordinal.exceedance(windows)

    def score(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``severity`` (the expected grade) and ``p_toxic`` (the probability of a grade above 0).

        The ``toxic`` column is true if ``p_toxic`` is at least ``threshold``. Does not shuffle.
        """

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            exceedance_probs = self.exceedance(chunk["text"])
            return {
                "doc_id": chunk["doc_id"],
                "severity": exceedance_probs.sum(axis=1),
                "p_toxic": exceedance_probs[:, 0],
            }

        scores_df = map_texts(
            select_id_and_text(docs_df),
            score_chunk,
            "doc_id BIGINT, severity DOUBLE, p_toxic DOUBLE",
        )
        return scores_df.withColumn("toxic", F.col("p_toxic") >= threshold)

    def keep(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` does not flag as toxic, preserving all columns."""
        return filter_texts(
            docs_df, lambda texts: self.exceedance(texts)[:, 0] < threshold
        )


def _hash_words_and_stems(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the lowercased words, plus the word index and hash of every word and stem."""
    lowercased = [
        text.decode(errors="replace").lower()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = TokenizedTexts.of(pa.array(lowercased, pa.large_string()), NOT_ALPHANUMERIC)
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        stemmed_indices = np.flatnonzero(words.ends - words.starts > stem_length)
        word_indices.append(stemmed_indices)
        hashes.append(
            hash_ranges(
                words.data,
                words.starts[stemmed_indices],
                np.full(len(stemmed_indices), stem_length),
                seed=1,
            )
        )
    return words, np.concatenate(word_indices), np.concatenate(hashes)


@dataclass(frozen=True)
class _MarkerMatches:
    """Matched ``markers`` and their word indices (``words``), in word order. Text ``t`` starts at ``offsets[t]``."""

    offsets: np.ndarray
    words: np.ndarray
    markers: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, markers: HashIndex) -> _MarkerMatches:
        words, word_indices, hashes = _hash_words_and_stems(texts)
        match_indices, marker_ids = markers.find(hashes)
        order = np.argsort(word_indices[match_indices], kind="stable")
        sorted_word_indices = word_indices[match_indices[order]]
        return cls(
            np.searchsorted(sorted_word_indices, words.offsets),
            sorted_word_indices,
            marker_ids[order],
            words.counts,
        )

    def worst_windows(self, weights: np.ndarray, width: int) -> SparseRows:
        """Return the marker counts in each text's highest-scoring window of ``width`` words that starts at a marker.

        Counts are scaled by the inverse square root of the smoothed window length, so the same words carry more weight
        in a shorter text. A text with no window scoring above 0 has no features.
        """
        rows = counts_to_run_ids(np.diff(self.offsets))
        positions = (rows << 32) + self.words
        cumulative_weights = np.append(0, np.cumsum(weights[self.markers]))
        starts = np.flatnonzero(is_run_start(positions))
        stops = np.searchsorted(positions, positions[starts] + width)
        window_scores = cumulative_weights[stops] - cumulative_weights[starts]
        top_windows = np.lexsort((-window_scores, rows[starts]))[
            is_run_start(rows[starts])
        ]
        top_windows = top_windows[window_scores[top_windows] > 0]
        match_indices = concat_ranges(
            starts[top_windows], stops[top_windows] - starts[top_windows]
        )
        scale_factors = 10 / np.sqrt(np.minimum(self.lengths, width) + 50)
        return SparseRows.counting(
            rows[match_indices], self.markers[match_indices], scale_factors
        )


def _count_document_frequencies(chunk: pa.RecordBatch) -> Columns:
    """Count the toxic and clean texts in the chunk that contain each word and stem."""
    words, word_indices, hashes = _hash_words_and_stems(chunk["text"])
    unique_hashes, feature_ids = np.unique(hashes, return_inverse=True)
    doc_term_matrix = SparseRows.counting(
        words.texts()[word_indices], feature_ids, np.ones(len(chunk))
    )
    is_toxic = np.repeat(
        chunk["grade"].to_numpy() > 0, np.diff(doc_term_matrix.offsets)
    )
    toxic_counts, clean_counts = (
        np.bincount(doc_term_matrix.features[mask], minlength=len(unique_hashes))
        for mask in (is_toxic, ~is_toxic)
    )
    return {
        "feature": unique_hashes.view(np.int64),
        "toxic": toxic_counts,
        "clean": clean_counts,
    }


def _find_markers(sample_df: DataFrame) -> HashIndex:
    """Return all words and stems in the labelled sample that meet the lift and G-test thresholds, with no size cap."""
    num_toxic, num_clean = (
        max(count, 1)
        for count in sample_df.selectExpr(
            "count_if(grade > 0)", "count_if(grade = 0)"
        ).first()
    )

    def g_statistic_term(count_col: str, num_docs: int) -> Column:
        expected = (
            (F.col("toxic") + F.col("clean")) * num_docs / (num_toxic + num_clean)
        )
        return 2 * F.col(count_col) * F.log(F.greatest(count_col, F.lit(1)) / expected)

    markers_df = (
        map_texts(
            sample_df,
            _count_document_frequencies,
            "feature BIGINT, toxic BIGINT, clean BIGINT",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") * num_clean >= F.col("clean") * num_toxic * _MIN_LIFT)
        .select(
            "feature",
            (
                g_statistic_term("toxic", num_toxic)
                + g_statistic_term("clean", num_clean)
            ).alias("evidence"),
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return HashIndex(markers_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _max_abusive_markers_per_window(
    matches: _MarkerMatches, num_markers: int, flags: np.ndarray, window_words: int
) -> np.ndarray:
    """Return each text's maximum length-scaled count of abusive markers in a single window."""
    flagged_counts = np.bincount(
        matches.markers, np.repeat(flags, np.diff(matches.offsets)), num_markers
    )
    is_abusive = flagged_counts >= _ABUSIVE_THRESHOLD * np.bincount(
        matches.markers, minlength=num_markers
    )
    return matches.worst_windows(is_abusive, window_words).times(is_abusive)


def grade_by_quantile(
    flags: np.ndarray, scores: np.ndarray, num_grades: int
) -> np.ndarray:
    """Assign grade 0 to unflagged rows and bin flagged rows into grades 1 to ``num_grades`` by score quantile."""
    if not flags.any():
        return flags
    bin_edges = np.quantile(scores[flags > 0], np.arange(1, num_grades) / num_grades)
    return flags * (1 + np.searchsorted(bin_edges, scores))
