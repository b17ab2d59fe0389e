"""Align the tokens of two tokenizers, A and B, per document and across a corpus.

Use this to transfer labels or teacher probabilities between vocabularies, and to find the B ids that each A id
most often aligns with.

Both tokenizers split the same bytes, so each has a token-by-byte incidence matrix. The product ``A @ B.T`` has an entry
for every pair of tokens that share bytes: an *overlap link*. The token boundaries common to both split a text into
*groups*, the shortest spans made up of whole tokens on both sides. The product of the two token-by-group incidence
matrices links every A and B token in the same group. Concatenated texts share no bytes, so a single product covers
all texts in a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    is_run_start,
    counts_to_offsets,
    counts_to_run_ids,
)
from shelfcast.llm.csr import CsrMatrix, CooEntries
from shelfcast.llm.tasks import (
    Columns,
    arrow_schema,
    chunk_bounds,
    select_id_and_text,
    map_texts,
    quoted,
    ship_library,
    text_or_empty,
    unique_column_name,
)
from shelfcast.llm.token_ids import ENCODING_CHUNK_BYTES
from shelfcast.llm.tokenizer_pair import Tokens, pair_encoder
from shelfcast.operators.skew import MAX_BROADCAST_ROWS, disable_broadcast
from shelfcast.sources.scratch import materialize, materialize_with_metrics

_ALIGNMENT_SCHEMA = """
    doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_group_links BIGINT,
    groups STRING, id_pairs ARRAY<STRUCT<a_id: INT, b_id: INT, links: INT>>
"""
_LINKS_SCHEMA = "doc_id BIGINT, group BIGINT, a_position BIGINT, b_position BIGINT, a_id INT, b_id INT, weight BIGINT"
# Bits per token id in the sort key, which packs a text's index within its chunk and two token ids.
_ID_BITS = 22
# Separator after an id in the ``groups`` string: within a side, after side A, after a group, and at the end.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class Aligner:
    """Aligns tokenizer A (the contents of a byte-level ``tokenizers`` file) with B (a serialized SentencePiece model).

    A encodes the text with a space prepended; B adds that space itself. Neither adds special tokens, and special
    token strings in the input are treated as plain text. ``word_by_word`` is much faster, but is only for the
    tokenizers listed in :class:`~shelfcast.llm.tokenizer_pair.PairEncoder`.

    A text yields no tokens if it is null or empty, or if either tokenizer alters its bytes. Long texts are not
    truncated. Each row is aligned independently, even if its ``doc_id`` is null or duplicated. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """

    a_definition: str
    b_model: bytes
    word_by_word: bool = False

    @classmethod
    def read(cls, a_file: str, b_file: str, word_by_word: bool = False) -> Aligner:
        """Load both tokenizers from files, which only need to exist on the driver."""
        return cls(
            Path(a_file).read_text(encoding="utf-8"),
            Path(b_file).read_bytes(),
            word_by_word,
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its token, group, overlap link and group link counts. Does not shuffle.

        ``groups`` lists the ids in order, as in ``a1,a2|b1;a3|b2,b3``. ``id_pairs`` holds each distinct overlapping
        ``a_id`` and ``b_id`` with its number of ``links``. If there are no tokens, both are empty and all counts are 0.
        """

        def align_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                **self._alignment(chunk["text"]).summary(),
            }

        return map_texts(
            select_id_and_text(docs),
            align_chunk,
            _ALIGNMENT_SCHEMA,
            chunk_bytes=ENCODING_CHUNK_BYTES,
        )

    def links(self, docs: DataFrame, shared_group: bool = False) -> DataFrame:
        """Return one row per overlap link with its ``group``, token positions and ids, and ``weight`` (shared bytes).

        With ``shared_group``, every A token is linked to every B token in its group with weight 1. Positions and
        groups are zero-based. Rows are emitted in bounded batches regardless of group size. Does not shuffle.
        """
        ship_library(docs.sparkSession)
        schema = arrow_schema(_LINKS_SCHEMA)

        def generate_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[bounds]
                for batch in batches
                for bounds in chunk_bounds(batch["text"])
            ):
                alignment = self._alignment(chunk["text"])
                left, right = (
                    alignment.group_incidence()
                    if shared_group
                    else alignment.byte_incidence()
                )
                for block in left.times(right):
                    yield pa.RecordBatch.from_pydict(
                        alignment.describe(block, chunk["doc_id"]), schema=schema
                    )

        return select_id_and_text(docs).mapInArrow(generate_links, _LINKS_SCHEMA)

    def carry(
        self, docs: DataFrame, a_values: str, additive: bool = False
    ) -> DataFrame:
        """Project the column ``a_values`` (one number per A token) onto the B tokens. Does not shuffle.

        Returns ``doc_id`` and ``b_values``. Each B token gets the mean over its bytes, which suits scores and masks.
        With ``additive``, each A token's value is instead split evenly across its bytes, which preserves per-group
        sums such as log probabilities.

        ``b_values`` is null if the input array is null or its length differs from the A token count. A null element
        produces NaN for the B tokens it overlaps.
        """

        def project_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "b_values": self._alignment(chunk["text"]).carry(chunk["a"], additive),
            }

        values_col = F.col(quoted(a_values)).cast("array<double>").alias("a")
        input_df = docs.select(
            F.col("doc_id").cast("long"), text_or_empty(), values_col
        )
        return map_texts(
            input_df,
            project_chunk,
            "doc_id BIGINT, b_values ARRAY<DOUBLE>",
            chunk_bytes=ENCODING_CHUNK_BYTES,
        )

    def _alignment(self, texts: pa.Array) -> _Alignment:
        return _Alignment(
            *pair_encoder(self.a_definition, self.b_model, self.word_by_word).encode(
                texts
            )
        )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count the rows of :meth:`Aligner.align` output that link each ``a_id`` and ``b_id``, as ``documents``.

    ``is_best`` marks the pair with the highest document count for each A id, including ties.
    """
    return (
        aligned.select(F.inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
        .withColumn(
            "is_best",
            F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
        )
    )


def with_corpus_support(
    aligned: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Replace ``id_pairs`` in :meth:`Aligner.align` output with corpus-wide support statistics for each row's links.

    ``n_best`` counts the row's links whose pair is the most frequent for its A id, and ``count_sum`` sums the document
    count of each link's pair. Both are 0 for rows without links. Other columns are preserved.

    The pair counts are broadcast if there are at most ``broadcast_rows`` distinct pairs. Otherwise a shuffle join is
    used, in a form that lets adaptive query execution split skewed keys (pairs that occur in nearly every document).
    """
    row_id_col = unique_column_name(aligned, "row")
    support_col = unique_column_name(aligned, "support")
    indexed = materialize(
        aligned.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    pair_counts, metrics = materialize_with_metrics(
        count_id_pairs(indexed), pairs="count(*)"
    )
    totals = (
        indexed.select(row_id_col, F.inline("id_pairs"))
        .join(
            (
                F.broadcast(pair_counts)
                if metrics.pairs <= broadcast_rows
                else disable_broadcast(pair_counts)
            ),
            ["a_id", "b_id"],
        )
        .groupBy(row_id_col)
        .agg(
            F.expr(
                "struct(sum(if(is_best, links, 0)) AS n_best, sum(links * documents) AS count_sum)"
            ).alias(support_col)
        )
    )
    output_columns = {
        name: F.coalesce(F.col(support_col)[name], F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        indexed.drop("id_pairs")
        .join(disable_broadcast(totals), row_id_col, "left")
        .withColumns(output_columns)
        .drop(row_id_col, support_col)
    )


class _Alignment:
    """Token alignment for a batch of texts. Group ``g`` starts at token indices ``a_cuts[g]`` and ``b_cuts[g]``."""

    def __init__(self, a: Tokens, b: Tokens) -> None:
        self.a, self.b = a, b
        a_boundaries = counts_to_offsets(a.sizes)
        b_boundaries = counts_to_offsets(b.sizes)
        self.a_cuts = np.flatnonzero(np.isin(a_boundaries, b_boundaries, kind="table"))
        self.b_cuts = np.flatnonzero(np.isin(b_boundaries, a_boundaries, kind="table"))
        self.group_offsets = np.searchsorted(self.a_cuts, a.offsets)
        self.text_of_a = counts_to_run_ids(np.diff(a.offsets))

    def byte_incidence(self) -> tuple[CsrMatrix, CsrMatrix]:
        """Return the (A token x byte) and (byte x B token) incidence matrices."""
        return (
            CsrMatrix.incidence(self.a.sizes),
            CsrMatrix.incidence(self.b.sizes).transposed(),
        )

    def group_incidence(self) -> tuple[CsrMatrix, CsrMatrix]:
        """Return the (A token x group) and (group x B token) incidence matrices."""
        return CsrMatrix.incidence(
            np.diff(self.a_cuts)
        ).transposed(), CsrMatrix.incidence(np.diff(self.b_cuts))

    def describe(self, links: CooEntries, doc_ids: pa.Array) -> Columns:
        text_indices = self.text_of_a[links.rows]
        return {
            "doc_id": doc_ids.take(text_indices),
            "group": np.searchsorted(self.a_cuts, links.rows, "right")
            - 1
            - self.group_offsets[text_indices],
            "a_position": links.rows - self.a.offsets[text_indices],
            "b_position": links.columns - self.b.offsets[text_indices],
            "a_id": self.a.ids[links.rows],
            "b_id": self.b.ids[links.columns],
            "weight": links.values,
        }

    def carry(self, a_values: pa.Array, additive: bool) -> pa.Array:
        length_matches = pc.list_value_length(a_values).fill_null(
            -1
        ).to_numpy() == np.diff(self.a.offsets)
        a_flat = np.zeros(len(self.a.ids))
        b_flat = np.zeros(len(self.b.ids))
        a_flat[length_matches[self.text_of_a]] = (
            a_values.filter(length_matches).flatten().to_numpy(zero_copy_only=False)
        )
        for links in CsrMatrix.times(*self.byte_incidence()):
            token_sizes = (
                self.a.sizes[links.rows] if additive else self.b.sizes[links.columns]
            )
            np.add.at(
                b_flat, links.columns, a_flat[links.rows] * links.values / token_sizes
            )
        return pc.if_else(length_matches, to_list_array(b_flat, self.b.offsets), None)

    def summary(self) -> Columns:
        # Each token belongs to exactly one group, so the product's multiplication count equals its link count.
        group_link_offsets = CsrMatrix.work_offsets(*self.group_incidence())[
            self.a.offsets
        ]
        return {
            "n_a": np.diff(self.a.offsets),
            "n_b": np.diff(self.b.offsets),
            "n_groups": np.diff(self.group_offsets),
            "n_group_links": np.diff(group_link_offsets),
            "groups": self._listed_groups(),
            **self._linked_ids(),
        }

    def _linked_ids(self) -> Columns:
        key_prefixes = ((self.text_of_a << _ID_BITS) + self.a.ids) << _ID_BITS
        blocks = (
            key_prefixes[links.rows] + self.b.ids[links.columns]
            for links in CsrMatrix.times(*self.byte_incidence())
        )
        keys = np.sort(np.concatenate([np.zeros(0, np.int64), *blocks]))
        link_offsets = np.searchsorted(
            keys, np.arange(len(self.a.offsets)) << 2 * _ID_BITS
        )
        run_starts = np.flatnonzero(is_run_start(keys))
        a_ids, b_ids = (
            (keys[run_starts] >> shift) & ((1 << _ID_BITS) - 1)
            for shift in (_ID_BITS, 0)
        )
        fields = [
            values.astype(np.int32)
            for values in (a_ids, b_ids, np.diff(run_starts, append=len(keys)))
        ]
        pairs = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "links"])
        return {
            "n_links": np.diff(link_offsets),
            "id_pairs": to_list_array(pairs, np.searchsorted(run_starts, link_offsets)),
        }

    def _listed_groups(self) -> pa.Array:
        """Format each text's ``groups`` string, using a lookup table keyed by token id and trailing separator."""
        a_labels = self.a.ids * len(_SEPARATORS)
        b_labels = self.b.ids * len(_SEPARATORS)
        a_labels[self.a_cuts[1:] - 1] += _SEPARATORS.index("|")
        b_labels[self.b_cuts[1:] - 1] += _SEPARATORS.index(";")
        b_labels[np.unique(self.b.offsets)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        labels = np.empty(len(a_labels) + len(b_labels), np.int64)
        labels[
            np.arange(len(a_labels)) + np.repeat(self.b_cuts[:-1], np.diff(self.a_cuts))
        ] = a_labels
        labels[
            np.arange(len(b_labels)) + np.repeat(self.a_cuts[1:], np.diff(self.b_cuts))
        ] = b_labels
        label_strings = _build_number_labels(
            int(labels.max(initial=0)).bit_length()
        ).take(labels)
        return pc.binary_join(
            to_list_array(label_strings, self.a.offsets + self.b.offsets), ""
        )


@cache
def _build_number_labels(label_bits: int) -> pa.Array:
    decoded_labels = (
        divmod(label, len(_SEPARATORS)) for label in range(1 << label_bits)
    )
    return pa.array(
        [
            f"{token_id}{_SEPARATORS[separator_index]}"
            for token_id, separator_index in decoded_labels
        ]
    )
