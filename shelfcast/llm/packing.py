"""Pack tokenised documents into training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so bin packing is solved once for the whole corpus on the
histogram of piece lengths, which has at most ``capacity`` rows. Spark then ranks the pieces within each
length and joins them to that plan to get their positions. The result is independent of input partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import counts_to_run_ids, concat_ranges
from shelfcast.llm.bin_packing import BinGroup, pack_bins
from shelfcast.llm.tasks import Columns, arrow_schema, select_id_and_text, map_texts
from shelfcast.llm.token_ids import (
    ENCODING_CHUNK_BYTES,
    ID_BYTES,
    pack_ids,
    text_encoder,
)
from shelfcast.operators.skew import with_running_totals
from shelfcast.sources.scratch import materialize

_PLACEMENT_SCHEMA = "length BIGINT, first_rank BIGINT, stop_rank BIGINT, each BIGINT, first_sequence BIGINT, first_offset BIGINT"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split the result into pieces of at most ``capacity`` token ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    ``tokenizer_file`` is a ``tokenizers`` JSON file that is only needed on the driver. Set ``word_by_word`` if the
    tokenizer ignores case and whitespace; each distinct word is then encoded once, which is much faster.

    A null or empty text produces one piece containing ``end_id``. Rows with null or duplicate ids are processed too.
    Other columns are ignored, and empty input gives an empty result.
    """
    validate_integer(capacity, "capacity", at_least=1)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = pack_ids([end_id])

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = [
            ids + end_token
            for ids in text_encoder(tokenizer_json, word_by_word).encode(batch["text"])
        ]
        lengths = np.array([len(ids) // ID_BYTES for ids in encoded])
        piece_counts = -(-lengths // capacity)
        row_indices = counts_to_run_ids(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts = piece_indices * capacity
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": starts,
            "length": np.minimum(lengths[row_indices] - starts, capacity),
            "ids": [
                encoded[row][offset : offset + capacity * ID_BYTES]
                for row, offset in zip(row_indices, starts * ID_BYTES)
            ],
        }

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_texts(
        select_id_and_text(docs),
        tokenize_batch,
        schema,
        chunk_bytes=ENCODING_CHUNK_BYTES,
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or overwrite the ``sequence_id`` and ``offset`` columns of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Sequences are numbered from 0, have no gaps and contain at most ``capacity`` tokens. Pieces of equal length
    are assigned in ``doc_id``, ``piece`` order, and each duplicate row gets its own position. A length that is null or
    outside 1 to ``capacity`` raises ``BadArgument``. Other columns are preserved, and empty input gives an empty result.
    """
    validate_integer(capacity, "capacity", at_least=1)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            valid_length.alias("length"), F.struct("*").alias("row")
        )
    )
    histogram = dict(keyed_df.groupBy("length").count().collect())
    if None in histogram:
        raise BadArgument(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    schema = arrow_schema(_PLACEMENT_SCHEMA)
    plan = pa.Table.from_pylist(
        [
            dict(zip(schema.names, row))
            for row in _places(pack_bins(histogram, capacity))
        ],
        schema,
    )
    # The plan is safe to broadcast: it has a few rows per distinct length, regardless of the number of pieces.
    placements_df = F.broadcast(pieces.sparkSession.createDataFrame(plan))
    return (
        with_running_totals(
            keyed_df, ["length"], ["row.doc_id", "row.piece"], number=F.lit(1)
        )
        .join(placements_df, "length")
        .filter("number > first_rank AND number <= stop_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (number - 1 - first_rank) DIV each AS sequence_id",
            "first_offset + (number - 1 - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces."""
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _places(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_SCHEMA`` row per run in the plan, mapping a rank range of equal-length pieces to positions."""
    assigned_counts, sequence_id = Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, per_bin in bin_group.runs:
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + per_bin * bin_group.count, per_bin, sequence_id, offset
            assigned_counts[length] += per_bin * bin_group.count
            offset += per_bin * length
        sequence_id += bin_group.count
