"""Exact BM25 search over an inverted index that is sharded by document.

Each task indexes the documents it reads, so postings are never shuffled and a term that occurs in every document
does not become a hot key. Shards store raw term counts and are scored with corpus-wide document frequencies and
mean length, so scores are comparable across shards and their top-k lists merge exactly.

Shards are searched in two phases (*waves*). The first searches a small random sample, which gives each query a lower
bound on its final k-th best score. Every task in the second starts from that threshold. A query skips any shard whose
upper bound is below the threshold, and the postings of a shard that all queries skip are never decoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import (
    to_list_array,
    is_run_start,
    counts_to_offsets,
    to_single_row_list,
    concat_ranges,
    reduce_runs,
)
from shelfcast.llm.block_max_wand import (
    ShardSearcher,
    TopK,
    can_improve,
    select_queries,
)
from shelfcast.llm.tasks import (
    Columns,
    chunk_bounds,
    flat,
    select_id_and_text,
    map_texts,
    ship_library,
)
from shelfcast.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from shelfcast.operators.skew import (
    MAX_BROADCAST_ROWS,
    join_skewed_lookup,
    disable_broadcast,
)
from shelfcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

_SHARD_SCHEMA = """
    doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, n_words BIGINT,
    terms ARRAY<BINARY>, list_sizes ARRAY<INT>, top_counts ARRAY<INT>, least_lengths ARRAY<INT>,
    places BINARY, counts BINARY
"""
_QUERY_BLOCK_SCHEMA = """
    block BIGINT, query_ids ARRAY<BIGINT>, query_sizes ARRAY<BIGINT>, query_terms ARRAY<INT>,
    block_terms ARRAY<BINARY>, frequencies ARRAY<BIGINT>
"""
_SEARCH_METRICS = (
    "shards_read",
    "shards_skipped",
    "blocks_read",
    "blocks_skipped",
    "scored",
)
_HITS_SCHEMA = "query_id BIGINT, doc_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>" + "".join(
    f", {n} BIGINT" for n in _SEARCH_METRICS
)
_POSITION_DTYPE = np.dtype("<u2")
_MAX_DOCS_PER_SHARD = 1 << 15
# About one in this many shards is sampled into the first wave.
_FIRST_WAVE_SIZE = 8
_CLUSTERS = 8
_CLUSTER_TERMS = 256
_CLUSTER_STEPS = 4
# Term scores are rounded up to a multiple of this unit, so sums are exact in any order and equal texts tie exactly.
_SCORE_UNIT = 2.0**-30


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index. ``shards`` has one row per shard, with its ``wave``, documents, terms and postings.

    Terms are runs of digits, letters and non-ASCII characters, with A to Z lower-cased.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        path: str | None = None,
        shard_postings: int = 1_500_000,
    ) -> SearchIndex:
        """Index each full ``text`` by ``doc_id``, writing to the new directory ``path`` or a temporary one for this run.

        A null or empty text counts as a document but matches nothing. Rows with a null id are dropped, and rows with
        the same id are separate documents. Other columns are ignored, and an index of empty input matches nothing.
        """
        validate_integer(shard_postings, "shard_postings", at_least=1)
        spark = docs_df.sparkSession
        path = path or new_scratch_path(docs_df.sparkSession)
        ship_library(spark)
        valid_df = select_id_and_text(docs_df).filter("doc_id IS NOT NULL")
        shards_df = valid_df.mapInArrow(
            lambda batches: _build_shards(batches, shard_postings), _SHARD_SCHEMA
        )
        wave = F.when(
            F.pmod(F.xxhash64("doc_ids"), F.lit(_FIRST_WAVE_SIZE)) == 0, 1
        ).otherwise(2)
        shards_df.withColumn("wave", wave).write.partitionBy("wave").parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        return cls(spark.read.schema(f"{_SHARD_SCHEMA}, wave INT").parquet(path))

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 1_000_000,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each query ``text``.

        Each distinct query term contributes ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``
        with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken by the smaller ``doc_id``. Only documents
        that share a term with the query are returned, so a null or empty query returns no rows, as does one with a
        null id. Rows with the same ``query_id`` form one query. Queries may have any length, and are batched into
        blocks of about ``block_terms`` terms.
        """
        return _rank_top_k(self._visit(queries_df, k, k1, b, block_terms), k)

    def effort(
        self,
        queries_df: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 1_000_000,
    ) -> DataFrame:
        """Return :meth:`search` metrics for each ``query_id`` that has at least one indexed term.

        The metrics count the shards read and skipped, the blocks read and skipped within the shards that were read,
        and the documents fully ``scored``.
        """
        hits_df = self._visit(queries_df, k, k1, b, block_terms)
        return hits_df.groupBy("query_id").agg(
            *(F.sum(name).alias(name) for name in _SEARCH_METRICS)
        )

    def _visit(
        self, queries_df: DataFrame, k: int, k1: float, b: float, block_terms: int
    ) -> DataFrame:
        """Run both waves and return each task's hits and metrics for each query."""
        validate_integer(k, "k", at_least=1)
        validate_integer(block_terms, "block_terms", at_least=1)
        if k1 < 0 or not 0 <= b <= 1:
            raise BadArgument("k1 must not be negative, and b must lie between 0 and 1")
        num_docs, num_words = self.shards.agg(
            F.sum(F.size("doc_ids")), F.sum("n_words")
        ).first()
        scorer = _Bm25(k1, b, num_docs or 0, num_words / num_docs if num_words else 1)

        valid_df = select_id_and_text(queries_df, "query_id").filter(
            "query_id IS NOT NULL"
        )
        terms_df = materialize(
            map_texts(valid_df, _extract_query_terms, "query_id BIGINT, term BINARY")
        )
        block_id = F.pmod(
            F.xxhash64("query_id"),
            F.lit(max(math.ceil(terms_df.count() / block_terms), 1)),
        ).alias("block")
        term_stats_df = join_skewed_lookup(
            terms_df, self._frequencies(terms_df), ["term"]
        ).select("*", block_id)
        blocks_df = materialize(
            term_stats_df.groupBy("block").applyInArrow(
                _pack_queries, _QUERY_BLOCK_SCHEMA
            )
        )

        def search_wave(wave: int, query_blocks_df: DataFrame) -> DataFrame:
            # Each task reads its query block and its shards from storage, avoiding both a shuffle and a broadcast.
            block_shards_df = query_blocks_df.hint("shuffle_replicate_nl").join(
                self.shards.filter(F.col("wave") == wave)
            )
            return block_shards_df.mapInArrow(
                lambda batches: _search_shards(batches, scorer, k), _HITS_SCHEMA
            )

        first_wave_df = materialize(search_wave(1, blocks_df))
        kth_best_df = _rank_top_k(first_wave_df, k).filter(F.col("rank") == k)
        thresholds_df = kth_best_df.groupBy(block_id).agg(
            F.collect_list(F.struct("query_id", "score")).alias("floors")
        )
        return first_wave_df.union(
            search_wave(
                2,
                materialize(
                    blocks_df.join(disable_broadcast(thresholds_df), "block", "left")
                ),
            )
        )

    def _frequencies(self, terms: DataFrame) -> DataFrame:
        """Return the corpus-wide document frequency of each of ``terms``. The result may include other terms.

        If there are few enough terms to broadcast, a semi join filters out the other terms before the shuffle.
        """
        shard_terms_df = self.shards.selectExpr(
            "inline(arrays_zip(terms, list_sizes)) AS (term, documents)"
        )
        term_hashes_df, metrics = materialize_with_metrics(
            terms.selectExpr("xxhash64(term) AS asked").distinct(), terms="count(*)"
        )
        if metrics.terms <= MAX_BROADCAST_ROWS:
            shard_terms_df = shard_terms_df.join(
                F.broadcast(term_hashes_df),
                F.expr("xxhash64(term) = asked"),
                "left_semi",
            )
        return shard_terms_df.groupBy("term").agg(F.sum("documents").alias("frequency"))


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (
        hits_df.selectExpr(
            "query_id", "inline(arrays_zip(doc_ids, scores)) AS (doc_id, score)"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "doc_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class _Postings:
    """The distinct ``terms`` in a chunk of texts, with the term id, row index and term frequency of each posting."""

    terms: pa.Array
    numbers: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Postings:
        words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        pairs = np.sort(
            (encoded.indices.to_numpy().astype(np.int64) << 32) + words.texts()
        )
        run_starts = np.flatnonzero(is_run_start(pairs))
        counts = np.diff(run_starts, append=len(pairs)).astype(np.uint32)
        pairs = pairs[run_starts]
        return cls(
            encoded.dictionary,
            (pairs >> 32).astype(np.int32),
            pairs.astype(np.int32),
            counts,
            words.counts,
        )


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, chunks = [], []
    for batch in batches:
        for bounds in chunk_bounds(batch["text"]):
            doc_ids += batch["doc_id"][bounds].to_pylist()
            chunks.append(_Postings.of(batch["text"][bounds]))
            if (
                len(doc_ids) >= _MAX_DOCS_PER_SHARD
                or sum(len(chunk.rows) for chunk in chunks) >= shard_postings
            ):
                yield _build_inverted_index(np.array(doc_ids), chunks)
                doc_ids, chunks = [], []
    if chunks:
        yield _build_inverted_index(np.array(doc_ids), chunks)


def _build_inverted_index(
    doc_ids: np.ndarray, chunks: list[_Postings]
) -> pa.RecordBatch:
    """Build one shard. A term's maximum count and minimum document length bound its score for any corpus statistics."""
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    encoded = pa.concat_arrays([chunk.terms for chunk in chunks]).dictionary_encode()
    term_maps = np.split(
        encoded.indices.to_numpy(),
        counts_to_offsets([len(chunk.terms) for chunk in chunks])[1:-1],
    )
    row_offsets = counts_to_offsets([len(chunk.lengths) for chunk in chunks])[:-1]
    term_ids = np.concatenate(
        [
            term_map[chunk.numbers]
            for term_map, chunk in zip(term_maps, chunks, strict=True)
        ]
    )
    rows = np.concatenate(
        [offset + chunk.rows for offset, chunk in zip(row_offsets, chunks, strict=True)]
    )
    list_sizes = np.bincount(term_ids)
    doc_order = _order_by_cluster(lengths, list_sizes, term_ids, rows)
    doc_positions = np.argsort(doc_order).astype(_POSITION_DTYPE)[rows]
    order = np.argsort((term_ids.astype(np.int64) << 32) + doc_positions)
    doc_positions = doc_positions[order]
    counts = np.concatenate([chunk.counts for chunk in chunks])[order]
    lengths = lengths[doc_order]
    offsets = counts_to_offsets(list_sizes)
    shard = {
        "doc_ids": to_single_row_list(doc_ids[doc_order]),
        "lengths": to_single_row_list(lengths),
        "n_words": [lengths.sum()],
        "terms": to_single_row_list(encoded.dictionary.cast(pa.binary())),
        "list_sizes": to_single_row_list(list_sizes.astype(np.int32)),
        "top_counts": to_single_row_list(
            reduce_runs(np.maximum, counts, offsets).astype(np.int32)
        ),
        "least_lengths": to_single_row_list(
            reduce_runs(np.minimum, lengths.astype(np.int32)[doc_positions], offsets)
        ),
        "places": [doc_positions.tobytes()],
        "counts": [counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()],
    }
    return pa.RecordBatch.from_pydict(shard)


def _order_by_cluster(
    lengths: np.ndarray, list_sizes: np.ndarray, term_ids: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return row indices sorted by cluster and then by length, so that documents in a block have similar scores.

    Clusters come from spherical k-means on the shard's most frequent terms and tend to correspond to languages. The
    length order alternates between ascending and descending, so that the long documents of adjacent clusters, which
    raise every block maximum, share a block.
    """
    top_terms = np.argsort(-list_sizes, kind="stable")[:_CLUSTER_TERMS]
    columns = np.full(len(list_sizes), _CLUSTER_TERMS)
    columns[top_terms] = np.arange(len(top_terms))
    doc_term_matrix = np.zeros((len(lengths), _CLUSTER_TERMS + 1), np.float32)
    doc_term_matrix[rows, columns[term_ids]] = 1
    centroids = doc_term_matrix[
        np.linspace(0, len(lengths) - 1, _CLUSTERS, dtype=np.int64)
    ]
    for _ in range(_CLUSTER_STEPS):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        clusters = (doc_term_matrix @ centroids.T).argmax(axis=1)
        centroids = (clusters == np.arange(_CLUSTERS)[:, None]) @ doc_term_matrix
    clusters = np.unique(clusters, return_inverse=True)[1]
    return np.lexsort((np.where(clusters % 2, -lengths, lengths), clusters))


def _extract_query_terms(chunk: pa.RecordBatch) -> Columns:
    postings = _Postings.of(chunk["text"])
    return {
        "query_id": chunk["query_id"].take(postings.rows),
        "term": postings.terms.take(postings.numbers),
    }


def _pack_queries(terms: pa.Table) -> pa.Table:
    """Pack one block of queries into a single row, with its terms dictionary-encoded."""
    encoded = terms["term"].combine_chunks().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    frequencies = np.zeros(len(encoded.dictionary), np.int64)
    frequencies[term_ids] = terms["frequency"].to_numpy()
    query_ids, query_indices = np.unique(
        terms["query_id"].to_numpy(), return_inverse=True
    )
    pairs = np.sort((query_indices << 32) + term_ids)
    pairs = pairs[is_run_start(pairs)]
    list_columns = {
        "query_ids": query_ids,
        "query_sizes": np.bincount(pairs >> 32),
        "query_terms": pairs.astype(np.int32),
        "block_terms": encoded.dictionary,
        "frequencies": frequencies,
    }
    return pa.table(
        {
            "block": terms["block"][:1],
            **{
                name: to_single_row_list(values)
                for name, values in list_columns.items()
            },
        }
    )


@dataclass(frozen=True)
class _Bm25:
    k1: float
    b: float
    documents: int
    mean_length: float

    def search(self, block_shard: pa.RecordBatch, top_ks: list[TopK]) -> None:
        """Search one (query block, shard) pair, skipping queries whose top-k results the shard cannot improve."""
        term_ids = (
            pc.index_in(
                block_shard["block_terms"].flatten(), block_shard["terms"].flatten()
            )
            .fill_null(-1)
            .to_numpy()
        )
        frequencies = flat(block_shard["frequencies"])
        weights = (
            np.log1p((self.documents - frequencies + 0.5) / (frequencies + 0.5))
            * (self.k1 + 1)
            / _SCORE_UNIT
        )
        queries = (
            flat(block_shard["query_terms"]),
            flat(block_shard["query_sizes"]),
            top_ks,
        )
        read_mask = can_improve(self._bounds(block_shard, term_ids, weights), *queries)
        for top_k, should_read in zip(top_ks, read_mask.tolist(), strict=True):
            top_k.shards_read += should_read
            top_k.shards_skipped += not should_read
        if read_mask.any():
            self._searcher(block_shard, term_ids, weights).search(
                *select_queries(read_mask, *queries)
            )

    def _norms(self, lengths: np.ndarray) -> np.ndarray:
        return self.k1 * (1 - self.b + self.b * lengths / self.mean_length)

    def _bounds(
        self, shard: pa.RecordBatch, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return a score upper bound for each of ``term_ids`` (-1 if absent), with a one-unit margin for rounding."""
        max_counts = flat(shard["top_counts"])
        tf_bounds = np.append(
            max_counts / (max_counts + self._norms(flat(shard["least_lengths"]))), 0
        )
        return (np.ceil(tf_bounds[term_ids] * weights) + (term_ids >= 0)) * _SCORE_UNIT

    def _searcher(
        self, shard: pa.RecordBatch, term_ids: np.ndarray, weights: np.ndarray
    ) -> ShardSearcher:
        """Decode and score the posting lists of ``term_ids``, and return a searcher over them."""
        list_sizes = np.append(flat(shard["list_sizes"]), 0)
        sizes = list_sizes[term_ids]
        postings = concat_ranges(counts_to_offsets(list_sizes)[term_ids], sizes)
        doc_positions = shard["places"][0].as_buffer()
        counts = shard["counts"][0].as_buffer()
        # Each shard stores its counts in the narrowest integer type that fits the largest one.
        bytes_per_count = counts.size // list_sizes.sum() if counts.size else 1
        doc_positions = np.frombuffer(doc_positions, _POSITION_DTYPE)[postings]
        scores = np.frombuffer(counts, f"u{bytes_per_count}")[postings].astype(
            np.float64
        )
        scores /= scores + self._norms(flat(shard["lengths"]))[doc_positions]
        scores *= np.repeat(weights, sizes)
        return ShardSearcher(
            flat(shard["doc_ids"]), sizes, doc_positions, np.ceil(scores) * _SCORE_UNIT
        )


def _init_top_k(block_shard: pa.RecordBatch, k: int) -> dict[int, TopK]:
    """Create an empty top-k list for each query in the block, seeded with its first-wave threshold, if any."""
    top_ks = {query_id: TopK(k) for query_id in flat(block_shard["query_ids"]).tolist()}
    if "floors" in block_shard.column_names:
        for threshold in block_shard["floors"].flatten().to_pylist():
            top_ks[threshold["query_id"]].threshold = threshold["score"]
    return top_ks


def _search_shards(
    batches: Iterable[pa.RecordBatch], scorer: _Bm25, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k documents in this task's shards. Thresholds carry over from shard to shard."""
    rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for _, block_shards in groupby(
        rows, key=lambda block_shard: block_shard["block"][0].as_py()
    ):
        top_ks: dict[int, TopK] = {}
        for block_shard in block_shards:
            top_ks = top_ks or _init_top_k(block_shard, k)
            scorer.search(block_shard, list(top_ks.values()))
        offsets = counts_to_offsets([len(top_k.scores) for top_k in top_ks.values()])
        yield pa.RecordBatch.from_pydict(
            {
                "query_id": list(top_ks),
                "doc_ids": to_list_array(
                    np.concatenate([top_k.doc_ids for top_k in top_ks.values()]),
                    offsets,
                ),
                "scores": to_list_array(
                    np.concatenate([top_k.scores for top_k in top_ks.values()]), offsets
                ),
                **{
                    name: [getattr(top_k, name) for top_k in top_ks.values()]
                    for name in _SEARCH_METRICS
                },
            }
        )
