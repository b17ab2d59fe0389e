"""Language identification using one unigram model per language over a fixed subword vocabulary.

Each model treats pieces as independent, so the probability of a text is the sum, over all of its segmentations, of
the product of the piece probabilities (Kudo, 2018). No single segmentation is chosen: each language marginalises
over all of them with its own probabilities.

Fitting tokenizes the texts once to count distinct text spans (stretches) per language. Each expectation-maximisation
step is then a Spark job over those counts, and only the totals per language and piece are collected to the driver.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import groups
from shelfcast.llm.byte_pairs import BytePairs
from shelfcast.llm.piece_lattice import Lattice, PieceTrie
from shelfcast.llm.tasks import (
    Columns,
    arrow_schema,
    chunk_bounds,
    flat,
    select_id_and_text,
    map_texts,
    text_or_empty,
)
from shelfcast.sources.scratch import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MODEL_SCHEMA = "lang STRING, log_prior DOUBLE, log_probabilities ARRAY<DOUBLE>, vocabulary_sha256 STRING"
# Larger chunks have a lower proportion of distinct spans, so deduplication saves more work.
_CHUNK_BYTES = 4 << 20
_LANGUAGE_BATCH_SIZE = 8
# Smoothing weights for the cross-language mean and the uniform distribution, respectively. They limit the influence
# of foreign-language quotations and give a piece unseen in training the same low probability in every language.
_BORROWED, _BLIND = 0.01, 0.001


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. ``log_probabilities`` has one row per language (sorted) and one column per piece."""

    vocabulary: BytePairs
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: BytePairs,
        steps: int = 3,
        max_languages: int = 200,
    ) -> LanguageModel:
        """Fit on the full ``text`` of every row with a non-null ``lang`` and at least one letter, without sampling.

        Duplicate rows are counted each time, and other columns are ignored. The model is copied to every task, so
        exceeding ``max_languages`` raises ``BadArgument``. If no rows qualify, the model has no languages.
        """
        validate_integer(steps, "steps", at_least=1)
        validate_integer(max_languages, "max_languages", at_least=1)
        labelled_df = docs.select(F.col("lang").cast("string"), text_or_empty())
        labelled_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
        if len(doc_counts) > max_languages:
            raise BadArgument(
                f"the column lang has more than max_languages = {max_languages} values"
            )

        languages = tuple(sorted(doc_counts))
        vocab_size = len(vocabulary.ranks())
        priors = np.array(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        )
        model = cls(
            vocabulary,
            languages,
            np.log(priors),
            np.full((len(languages), vocab_size), -np.log(vocab_size)),
        )
        if languages:
            span_counts_df = materialize(model._count_stretches(labelled_df))
            for _ in range(steps):
                model = replace(
                    model,
                    log_probabilities=_smoothed_log_probabilities(
                        model._expected_counts(span_counts_df)
                    ),
                )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table, one row per language. Only a hash of the vocabulary is stored."""
        columns = {
            "lang": list(self.languages),
            "log_prior": self.log_priors,
            "log_probabilities": list(self.log_probabilities),
            "vocabulary_sha256": [_hash_vocabulary(self.vocabulary)]
            * len(self.languages),
        }
        spark.createDataFrame(
            pa.table(columns, arrow_schema(_MODEL_SCHEMA))
        ).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: BytePairs
    ) -> LanguageModel:
        """Load a model written by :meth:`save`. Raise ``BadArgument`` if it was fitted on a different ``vocabulary``."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        if set(table["vocabulary_sha256"].to_pylist()) - {_hash_vocabulary(vocabulary)}:
            raise BadArgument(f"the model at {path} was fitted on another vocabulary")
        log_probabilities = flat(table["log_probabilities"]).reshape(
            len(table), len(vocabulary.ranks())
        )
        return cls(
            vocabulary,
            tuple(table["lang"].to_pylist()),
            table["log_prior"].to_numpy(),
            log_probabilities,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` of the full ``text``, and its probability ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Each input row produces one output row, even if its id is null or
        duplicated. Other columns are ignored. No shuffle is required.
        """
        texts_df = select_id_and_text(docs)
        if not self.languages:
            return texts_df.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_chunk(chunk: pa.RecordBatch) -> Columns:
            log_joint = self.log_likelihoods(chunk["text"]) + self.log_priors[:, None]
            has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
            return {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(
                    np.where(has_letter, log_joint.argmax(axis=0), len(self.languages))
                ),
                "score": has_letter
                / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
            }

        # Each chunk holds one score per language and distinct span, so use smaller chunks when there are many languages.
        chunk_bytes = (
            _CHUNK_BYTES
            * _LANGUAGE_BATCH_SIZE
            // max(len(self.languages), _LANGUAGE_BATCH_SIZE)
        )
        texts_df = texts_df.withColumn(
            "has_letter", F.col("text").rlike(_LETTER_PATTERN)
        )
        return map_texts(
            texts_df,
            predict_chunk,
            "doc_id BIGINT, lang_pred STRING, score DOUBLE",
            chunk_bytes=chunk_bytes,
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text, prefixed with a space, as a languages-by-texts matrix."""
        trie = _build_trie(self.vocabulary)
        spans, offsets = trie.stretches(texts)
        encoded_spans = spans.dictionary_encode()
        span_scores = np.empty((len(self.languages), len(encoded_spans.dictionary)))
        for bounds in chunk_bounds(encoded_spans.dictionary):
            lattice = Lattice(trie, encoded_spans.dictionary[bounds])
            for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                language_batch = slice(start, start + _LANGUAGE_BATCH_SIZE)
                span_scores[language_batch, bounds] = lattice.log_likelihoods(
                    self.log_probabilities[language_batch]
                )
        span_indices = encoded_spans.indices.to_numpy().astype(np.int64)
        return np.array(
            [
                np.add.reduceat(scores[span_indices], offsets[:-1])
                for scores in span_scores
            ]
        )

    def _count_stretches(self, labelled_df: DataFrame) -> DataFrame:
        """Count ``occurrences`` per ``language`` and ``stretch``, pre-aggregating each chunk before the shuffle."""

        def count_spans(chunk: pa.RecordBatch) -> Columns:
            trie = _build_trie(self.vocabulary)
            language_ids = []
            span_counts = []
            for language_id, row_indices in groups(chunk["language"].to_numpy()):
                span_counts.append(
                    trie.stretches(chunk["text"].take(row_indices))[0].value_counts()
                )
                language_ids.append(
                    np.full(len(span_counts[-1]), language_id, np.int32)
                )
            spans, occurrences = pa.concat_arrays(span_counts).flatten()
            return {
                "language": np.concatenate(language_ids),
                "stretch": spans,
                "occurrences": occurrences,
            }

        language_id_col = (
            F.array_position(F.lit(list(self.languages)), F.col("lang")) - 1
        )
        indexed_df = labelled_df.select(language_id_col.alias("language"), "text")
        return (
            map_texts(
                indexed_df,
                count_spans,
                "language INT, stretch BINARY, occurrences BIGINT",
                chunk_bytes=_CHUNK_BYTES,
            )
            .groupBy("language", "stretch")
            .agg(F.sum("occurrences").alias("occurrences"))
        )

    def _expected_counts(self, span_counts_df: DataFrame) -> np.ndarray:
        """Compute the expected count of each piece in each language's spans under the current model (the E-step)."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trie = _build_trie(self.vocabulary)
            totals = defaultdict(float)
            for chunk in (
                batch[bounds]
                for batch in batches
                for bounds in chunk_bounds(batch["stretch"])
            ):
                for language_id, row_indices in groups(chunk["language"].to_numpy()):
                    lattice = Lattice(trie, chunk["stretch"].take(row_indices))
                    weights = chunk["occurrences"].to_numpy()
                    totals[language_id] += lattice.expected_counts(
                        self.log_probabilities[language_id], weights[row_indices]
                    )
            for language_id, piece_counts in totals.items():
                piece_ids = np.flatnonzero(piece_counts)
                yield pa.record_batch(
                    {
                        "cell": language_id * trie.size + piece_ids,
                        "uses": piece_counts[piece_ids],
                    }
                )

        sums = (
            span_counts_df.mapInArrow(aggregate_partition, "cell BIGINT, uses DOUBLE")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        counts = np.zeros_like(self.log_probabilities)
        counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
        return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return np.log(
        (1 - _BORROWED - _BLIND) * frequencies
        + _BORROWED * frequencies.mean(axis=0)
        + _BLIND / counts.shape[1]
    )


def _hash_vocabulary(vocabulary: BytePairs) -> str:
    return hashlib.sha256(vocabulary.rank_lines).hexdigest()


@lru_cache(maxsize=1)
def _build_trie(vocabulary: BytePairs) -> PieceTrie:
    return PieceTrie(list(vocabulary.ranks()))
