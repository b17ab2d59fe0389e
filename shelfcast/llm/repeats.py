"""Passage-level deduplication of a corpus, with a count-min sketch as a prefilter.

Documents are shuffled once into partitions (``part``) of a few megabytes, and each partition is read in three passes:

1. Build a sketch of its word windows. The sketches are merged slice by slice, and each partition receives its
   candidate cells: those estimated to contain a duplicate window. Nothing is broadcast.
2. Fingerprint only the candidate windows. Duplicates within the partition are resolved locally, so a passage is
   shuffled once per partition however common it is. The rest are grouped by fingerprint to find first occurrences.
3. Remove the words covered by later occurrences.

The sketch never underestimates, so the prefilter has no false negatives.

Partitions and slices exchange items through a :class:`~shelfcast.llm.relay.MultiHopShuffle`, so the rows per
partition do not grow linearly with the corpus. Equal items are combined at each hop, so a slice receives each window
a bounded number of times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.arguments import validate_integer
from shelfcast.llm import count_min
from shelfcast.llm.arrays import (
    HashIndex,
    to_list_array,
    is_run_start,
    counts_to_offsets,
    to_single_row_list,
    concat_ranges,
    reduce_runs,
)
from shelfcast.llm.relay import (
    ENVELOPE_SCHEMA,
    FAN_OUT,
    MultiHopShuffle,
    Values,
    get_node_id,
    get_payload,
)
from shelfcast.llm.tasks import (
    ROW_BYTES,
    arrow_schema,
    flat,
    quoted,
    ship_library,
    text_or_empty,
)
from shelfcast.llm.words import TokenizedTexts, hash_ranges, mix64, sliding_hashes

_SKETCHES_SCHEMA = f"{ENVELOPE_SCHEMA}, entries ARRAY<INT>"
_CANDIDATES_SCHEMA = f"{ENVELOPE_SCHEMA}, cells ARRAY<INT>"
_WINDOWS_SCHEMA = f"{ENVELOPE_SCHEMA}, high ARRAY<BIGINT>, low ARRAY<BIGINT>, doc_id ARRAY<BIGINT>, word ARRAY<INT>"
_REPEATS_SCHEMA = f"{ENVELOPE_SCHEMA}, word ARRAY<INT>"
_RESULT_SCHEMA = "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, cuts ARRAY<STRUCT<start: INT, stop: INT>>"


def remove_repeats(
    docs_df: DataFrame,
    window: int = 20,
    part_bytes: int = 4 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a run of ``window`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a document with a
    smaller ``doc_id``, or at an earlier position in the same document. Windows are taken from the original input and
    compared by 128-bit fingerprint. Each output row has ``doc_id``, the remaining ``text`` with its original
    whitespace, ``n_words``, ``n_removed`` and ``cuts``, the removed ranges of word indices.

    Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are not truncated. Rows
    with a null id are ordered last, and rows with the same id are ordered by text.
    Other columns are ignored, and empty input returns an empty result.

    ``fan_out`` is the maximum number of rows a partition sends into one shuffle. It does not affect the result.
    """
    return _remove_repeated_windows(docs_df, window, part_bytes, fan_out, []).drop(
        "others"
    )


def strip_repeats(
    docs_df: DataFrame,
    window: int = 20,
    part_bytes: int = 4 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply :func:`remove_repeats`, preserving all input columns and dropping rows whose words are all removed."""
    extra_cols = [name for name in docs_df.columns if name not in ("doc_id", "text")]
    return (
        _remove_repeated_windows(docs_df, window, part_bytes, fan_out, extra_cols)
        .filter("n_removed = 0 OR n_removed < n_words")
        .select(
            *(
                F.col("others")[name].alias(name) if name in extra_cols else name
                for name in docs_df.columns
            )
        )
    )


def _remove_repeated_windows(
    docs_df: DataFrame,
    window: int,
    part_bytes: int,
    fan_out: int,
    extra_cols: Sequence[str],
) -> DataFrame:
    validate_integer(window, "window", at_least=1)
    validate_integer(part_bytes, "part_bytes", at_least=1)
    spark = docs_df.sparkSession
    ship_library(spark)
    passthrough = F.struct(*map(quoted, extra_cols)) if extra_cols else F.lit(False)
    df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty(), passthrough.alias("others")
    )
    total_bytes = df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )
    shuffle = MultiHopShuffle.among(num_partitions, fan_out)
    passes = _DeduplicationPasses(window, num_partitions, shuffle)
    partition_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    df = df.withColumn("part", F.pmod(partition_hash, F.lit(num_partitions)))

    def group_by_partition():
        # Fresh column ids let the analyser distinguish the three uses; they still share one shuffle.
        return df.toDF(*df.columns).groupBy("part")

    schema = StructType.fromDDL(_RESULT_SCHEMA).add(
        "others", df.schema["others"].dataType
    )
    output_schema = arrow_schema(schema)
    sketches = shuffle.deliver(
        group_by_partition().applyInArrow(
            lambda partition: passes.sketch(partition), _SKETCHES_SCHEMA
        ),
        _merge_cells,
    )
    candidates = shuffle.deliver(
        sketches.applyInArrow(
            lambda table: passes.suspect_cells(table), _CANDIDATES_SCHEMA
        )
    )
    fingerprints_df = (
        group_by_partition()
        .cogroup(candidates)
        .applyInArrow(
            lambda partition, cells: passes.fingerprint(partition, cells),
            _WINDOWS_SCHEMA,
        )
    )
    windows = shuffle.deliver(
        fingerprints_df,
        lambda senders, _, payload: _mark_duplicate_windows(senders, payload),
    )
    duplicates = shuffle.deliver(
        windows.applyInArrow(
            lambda table: passes.later_occurrences(table), _REPEATS_SCHEMA
        )
    )
    return (
        group_by_partition()
        .cogroup(duplicates)
        .applyInArrow(
            lambda partition, starts: passes.cut(partition, starts).cast(output_schema),
            schema,
        )
    )


def _merge_cells(
    _parts: np.ndarray, slices: np.ndarray, sketches: Values
) -> tuple[np.ndarray, Values]:
    redundant_indices, entries = count_min.merge_duplicate_entries(
        slices, sketches["entries"]
    )
    return redundant_indices, {"entries": entries}


def _mark_duplicate_windows(
    partition_ids: np.ndarray, windows: Values
) -> tuple[np.ndarray, Values]:
    """Return the indices of all but the first window per fingerprint, and the payload with those windows marked.

    A window is marked by taking the bitwise complement of its ``word``. Marking is idempotent.
    """
    high = windows["high"]
    low = windows["low"]
    starts = windows["word"].copy()
    order = np.lexsort((partition_ids, windows["doc_id"], low, high))
    duplicate_indices = order[~is_run_start(high[order], low[order])]
    starts[duplicate_indices] = np.minimum(
        starts[duplicate_indices], ~starts[duplicate_indices]
    )
    return duplicate_indices, {**windows, "word": starts}


@dataclass(frozen=True)
class _DeduplicationPasses:
    """The three passes over a partition and the reduce steps between them.

    A window is identified by the index of its first word within the partition.
    """

    window: int
    parts: int
    relay: MultiHopShuffle

    @staticmethod
    def _read(partition: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
        partition = partition.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return partition, TokenizedTexts.of(partition["text"].combine_chunks())

    def _second_hashes(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Compute an independent hash of each window at the sorted ``starts``, hashing only the words they cover."""
        new_word_counts = np.minimum(
            np.diff(starts, append=len(words.starts)), self.window
        )
        covered = concat_ranges(starts, new_word_counts)
        hashes = hash_ranges(
            words.data,
            words.starts[covered],
            words.ends[covered] - words.starts[covered],
            seed=1,
        )
        return sliding_hashes(hashes, self.window)[
            counts_to_offsets(new_word_counts)[:-1]
        ]

    def sketch(self, partition: pa.Table) -> pa.Table:
        words = TokenizedTexts.of(partition["text"].combine_chunks())
        hashes = sliding_hashes(words.hashes(), self.window)[
            words.window_starts(self.window)
        ]
        slices, entries = count_min.build_sparse_sketch(hashes, self.parts)
        return self.relay.send(partition["part"][0].as_py(), slices, entries=entries)

    def suspect_cells(self, sketches: pa.Table) -> pa.Table:
        """Merge one slice of the sketch and send each partition its cells that may contain a duplicate."""
        cells, estimates = count_min.estimate_merged_counts(flat(sketches["entries"]))
        is_candidate = estimates > 1
        return self.relay.send(
            get_node_id(sketches),
            self.relay.routes(sketches)[is_candidate],
            cells=cells[is_candidate],
        )

    def fingerprint(self, partition: pa.Table, candidates: pa.Table) -> pa.Table:
        """Fingerprint and send the windows in any slice's candidate cells. Local duplicates go to a negative node id."""
        partition, words = self._read(partition)
        starts = words.window_starts(self.window)
        high = sliding_hashes(words.hashes(), self.window)[starts]
        cell_index = HashIndex(mix64(flat(candidates["cells"]).astype(np.uint64)))
        matched, _ = cell_index.find(mix64(count_min.compute_cells(high)))
        starts = starts[matched].astype(np.int32)
        high = high[matched].view(np.int64)
        low = self._second_hashes(words, starts).view(np.int64)

        order = np.lexsort((low, high))
        is_first = is_run_start(high[order], low[order])
        distinct = np.sort(order[is_first])
        duplicate_starts = np.sort(starts[order[~is_first]])
        partition_id = partition["part"][0].as_py()
        doc_ids = (
            partition["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[words.texts()[starts[distinct]]]
        )
        outgoing_rows = self.relay.send(
            partition_id,
            low[distinct] % self.parts,
            high=high[distinct],
            low=low[distinct],
            doc_id=doc_ids,
            word=starts[distinct],
        )
        local_duplicates = pa.table(
            {"node": [~partition_id], "word": to_single_row_list(duplicate_starts)}
        )
        return pa.concat_tables(
            [outgoing_rows, local_duplicates], promote_options="default"
        )

    def later_occurrences(self, windows: pa.Table) -> pa.Table:
        """Send each partition its windows that are not the first occurrence of their fingerprint."""
        if (node := get_node_id(windows)) < 0:
            starts = flat(windows["word"])
            return self.relay.send(~node, np.full(len(starts), ~node), word=starts)
        partition_ids = self.relay.routes(windows)
        starts = _mark_duplicate_windows(partition_ids, get_payload(windows))[1]["word"]
        return self.relay.send(
            node, partition_ids[starts < 0], word=~starts[starts < 0]
        )

    def cut(self, partition: pa.Table, duplicates: pa.Table) -> pa.Table:
        partition, words = self._read(partition)
        starts = np.sort(flat(duplicates["word"]))
        rows = words.texts()[starts]
        run_starts = np.flatnonzero(
            is_run_start(rows) | (np.diff(starts, prepend=0) > self.window)
        )
        rows = rows[run_starts]
        stops = np.maximum.reduceat(starts, run_starts) + self.window
        starts = starts[run_starts]
        first_words = words.offsets[rows]
        offsets = np.searchsorted(rows, np.arange(len(partition) + 1))

        # Remove each range with its trailing whitespace, or with its leading whitespace at the end of a text.
        at_end = stops == words.offsets[rows + 1]
        byte_starts = np.where(
            at_end & (starts > first_words),
            words.ends[starts - 1],
            words.starts[starts],
        )
        byte_stops = np.where(
            at_end, words.ends[stops - 1], words.starts.take(stops, mode="clip")
        )
        texts = []
        for row, row_cuts in enumerate(map(slice, offsets, offsets[1:])):
            retained_spans = map(
                slice,
                [words.text_starts[row], *byte_stops[row_cuts]],
                [*byte_starts[row_cuts], words.text_starts[row + 1] - 1],
            )
            texts.append(b"".join(words.data[span] for span in retained_spans))
        cuts = pa.StructArray.from_arrays(
            [starts - first_words, stops - first_words], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": partition["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": reduce_runs(np.add, stops - starts, offsets),
                "cuts": to_list_array(cuts, offsets),
                "others": partition["others"],
            }
        )
