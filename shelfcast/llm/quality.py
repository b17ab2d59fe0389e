"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Spark counts the vote patterns over the whole corpus, and
expectation-maximisation estimates each function's accuracy from those counts. The resulting probabilities are
soft labels for a logistic regression on hashed features, which can also score texts where every function abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import to_list_array, reduce_runs
from shelfcast.llm.linear import SPARSE_COLUMNS, SparseRows, minimise, sigmoid
from shelfcast.llm.tasks import (
    Columns,
    flat,
    select_id_and_text,
    filter_texts,
    map_texts,
)
from shelfcast.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    WordFeatures,
    apply_labelling_functions,
)
from shelfcast.llm.words import mix64

_NUM_FEATURES = 1 << 16
# Limits the collected vote pattern counts to 3 ** _MAX_LABELLERS rows.
_MAX_LABELLERS = 12
# Added to the word count when normalising features, so that a few unusual words do not over-penalise a short text.
_LENGTH_SMOOTHING_WORDS = 8
_L2_PENALTY = 0.003


@dataclass(frozen=True)
class QualityModel:
    """A document quality classifier. ``weights`` has one entry per hashed feature, followed by the intercept.

    Null or blank texts score 0, and long texts are not truncated. Rows are scored independently, even with null or
    duplicate ids, and other columns are ignored. A model fitted on no documents accepts every text that has words.
    """

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        training_rows: int = 8000,
    ) -> QualityModel:
        """Fit the label model on all of ``docs``, and the classifier on a sample of up to ``training_rows``."""
        validate_integer(training_rows, "training_rows", at_least=1)
        if not 1 <= len(labellers) <= _MAX_LABELLERS:
            raise BadArgument(f"there must be 1 to {_MAX_LABELLERS} labellers")
        docs = select_id_and_text(docs)
        patterns, counts = _count_votes(docs, labellers)
        label_model = LabelModel.fit(patterns, counts)

        def build_examples(batch: pa.RecordBatch) -> Columns:
            word_features = WordFeatures(batch["text"])
            feature_ids = _hash_features(word_features)
            features = SparseRows.counting(
                np.tile(word_features.rows, len(feature_ids)),
                feature_ids.ravel(),
                _length_normalizers(word_features),
            )
            return {
                "good": label_model.posterior(
                    apply_labelling_functions(word_features, labellers)
                ),
                **features.columns(),
            }

        sample_df = _sample_documents(docs, training_rows, int(counts.sum()))
        examples = map_texts(
            sample_df, build_examples, f"good DOUBLE, {SPARSE_COLUMNS}"
        ).toArrow()
        return cls(
            label_model,
            _fit_logistic(SparseRows.from_table(examples), examples["good"].to_numpy()),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        word_features = WordFeatures(texts)
        weight_sums = reduce_runs(
            np.add,
            self.weights.take(_hash_features(word_features)).sum(axis=0),
            word_features.words.offsets,
        )
        return sigmoid(
            weight_sums * _length_normalizers(word_features) + self.weights[-1]
        ) * (word_features.words.counts > 0)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``quality`` (the probability the text is good) and ``kept`` (``quality >= threshold``)."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                "quality": self.probabilities(batch["text"]),
            }

        scores_df = map_texts(
            select_id_and_text(docs), score_batch, "doc_id BIGINT, quality DOUBLE"
        )
        return scores_df.withColumn("kept", F.col("quality") >= threshold)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`score` marks as ``kept``, preserving all columns."""
        return filter_texts(docs, lambda texts: self.probabilities(texts) >= threshold)


def _count_votes(
    docs: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    def label_batch(batch: pa.RecordBatch) -> Columns:
        votes = apply_labelling_functions(WordFeatures(batch["text"]), labellers)
        return {
            "votes": to_list_array(
                votes.ravel(), np.arange(len(batch) + 1) * len(labellers)
            )
        }

    pattern_counts = (
        map_texts(docs, label_batch, "votes ARRAY<TINYINT>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    return (
        flat(pattern_counts["votes"]).reshape(-1, len(labellers)),
        pattern_counts["count"].to_numpy(),
    )


def _sample_documents(docs: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows out of ``total_rows``."""
    hashed_df = docs.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)
    )
    candidates_df = (
        hashed_df.filter(F.col("draw") * total_rows < 2 * max_rows + 50)
        .select("draw")
        .distinct()
    )
    cutoff = candidates_df.orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    return hashed_df.filter(F.col("draw") <= cutoff).dropDuplicates()


def _hash_features(word_features: WordFeatures) -> np.ndarray:
    """Return three hashed features per word: the word itself, its shape, and whether it repeats earlier text."""
    shape = (
        word_features.kinds.astype(np.int64) * 2 + word_features.piled_up
    ) * 4 + np.minimum(word_features.lengths // 3, 3)
    repetition = -1 - 2 * word_features.stuttered - word_features.echoed
    hashes = [
        word_features.hashes,
        mix64(shape.view(np.uint64)),
        mix64(repetition.view(np.uint64)),
    ]
    return np.array(hashes).view(np.int64) & (_NUM_FEATURES - 1)


def _length_normalizers(word_features: WordFeatures) -> np.ndarray:
    return 1 / (word_features.words.counts + _LENGTH_SMOOTHING_WORDS)


def _fit_logistic(features: SparseRows, soft_labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimise L2-regularised cross-entropy against ``soft_labels``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(weights) + weights[-1]
        errors = sigmoid(margins) - soft_labels
        loss = (
            np.logaddexp(0, margins) - soft_labels * margins
        ).sum() + _L2_PENALTY * (weights @ weights) / 2
        return (
            loss,
            np.append(features.transposed_times(errors, _NUM_FEATURES), errors.sum())
            + _L2_PENALTY * weights,
        )

    return minimise(objective, np.zeros(_NUM_FEATURES + 1))
