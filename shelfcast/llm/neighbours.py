"""Approximate nearest neighbour search using a k-means tree, with the search width calibrated to a target recall.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. Adjacent leaves are
grouped into shards of bounded size, and an oversized leaf is split across several shards. Each query
traverses the tree to select its leaves and is routed only to the shards that contain them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import (
    to_list_array,
    groups,
    is_run_start,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from shelfcast.llm.kmeans_tree import KMeansTree
from shelfcast.llm.tasks import flat, list_sizes, ship_library
from shelfcast.operators.series import union_by_name
from shelfcast.operators.skew import broadcast_if_small, spread
from shelfcast.sources.scratch import materialize

_ROUTES_SCHEMA = "vec_id BIGINT, vector ARRAY<DOUBLE>, stops ARRAY<STRUCT<shard: BIGINT, leaves: ARRAY<INT>>>"
_HITS_SCHEMA = (
    "query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>, leaves ARRAY<INT>"
)
_QUERIES_PER_TASK = 16_384
_QUERY_BATCH_SIZE = 64
_WIDENING_FACTOR = 1.1
# Upper bound on the rounding error between two squared distances, per dimension and relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-14


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the recall measured at that setting."""

    visits: int
    recall: float


@dataclass(frozen=True)
class _ShardLayout:
    """Per tree node: the number of vectors assigned to it, its first shard, and the number of shards it spans."""

    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, shard_rows: int) -> _ShardLayout:
        offsets = counts_to_offsets(sizes)
        return cls(sizes, offsets[:-1] // shard_rows, -(-sizes // shard_rows))

    def stops(self, leaves: np.ndarray) -> pa.StructArray:
        """Group ``leaves`` by the shards that contain them, returning one ``(shard, leaves)`` struct per shard."""
        shards = concat_ranges(self.first_shards[leaves], self.shard_counts[leaves])
        order = np.argsort(shards)
        run_starts = np.flatnonzero(is_run_start(shards[order]))
        shard_leaves = to_list_array(
            np.repeat(leaves, self.shard_counts[leaves])[order],
            np.append(run_starts, len(order)),
        )
        return pa.StructArray.from_arrays(
            [shards[order[run_starts]], shard_leaves], ["shard", "leaves"]
        )


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and the vectors it indexes, stored in ``rows`` (``vec_id``, ``vector``, ``leaf``, ``shard``).

    Rows are excluded from both indexing and querying if their id is null or their ``embedding`` is null, all zeros,
    or contains a null or non-finite value. Rows with the same ``vec_id`` are indexed separately, but as queries share
    one neighbour list. All vectors must have the same dimension, and a query of another dimension has no candidates;
    :func:`find_nearest_neighbours` supports mixed dimensions. Other columns are ignored. Empty input gives no results.
    """

    rows: DataFrame
    tree: KMeansTree
    layout: _ShardLayout

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 24,
        sample_rows: int = 30_000,
        shard_rows: int = 32_768,
    ) -> VectorIndex:
        """Fit the tree on at most ``sample_rows`` of ``vectors`` (``vec_id``, ``embedding``) and index them all."""
        validate_integer(branching, "branching", at_least=2)
        for name, value in {
            "leaf_size": leaf_size,
            "sample_rows": sample_rows,
            "shard_rows": shard_rows,
        }.items():
            validate_integer(value, name, at_least=1)
        spark = vectors.sparkSession
        ship_library(spark)
        valid_df = _filter_valid_vectors(vectors)
        (dimension, count), *other_dimensions = valid_df.groupBy(
            F.size("vector")
        ).count().take(2) or [(1, 0)]
        if other_dimensions:
            raise BadArgument(
                f"an index takes vectors of one length, not of {dimension} and {other_dimensions[0][0]}"
            )
        sample = _to_matrix(
            _sample_vectors(valid_df, sample_rows, count).toArrow(), dimension
        )
        tree = KMeansTree.fit(
            sample if count else np.zeros((1, dimension)), branching, leaf_size
        )

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "leaf", tree.leaves_of(_to_matrix(batch, dimension))
                )
                for batch in batches
            )

        assigned_df = materialize(
            valid_df.mapInArrow(
                assign_leaves, "vec_id BIGINT, vector ARRAY<DOUBLE>, leaf INT"
            )
        )
        # The node count is less than twice the sample size, which bounds the data collected and broadcast.
        leaf_counts = assigned_df.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(tree.centres), np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        layout = _ShardLayout.of(
            sizes, min(shard_rows, count // spark.sparkContext.defaultParallelism + 1)
        )
        shard_lookup = pa.table(
            {
                "leaf": np.arange(len(sizes)),
                "first": layout.first_shards,
                "shards": layout.shard_counts,
            }
        )
        sharded_df = assigned_df.join(
            F.broadcast(spark.createDataFrame(shard_lookup)), "leaf"
        ).selectExpr(
            "vec_id",
            "vector",
            "leaf",
            "first + pmod(xxhash64(vec_id), shards) AS shard",
        )
        return cls(sharded_df, tree, layout)

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97, probes: int = 256
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` has ``vec_id`` and ``embedding``, and ``score`` is the Euclidean distance. A query never matches
        its own id. It returns ``k`` rows, or all other vectors if there are fewer, with ties broken by the smaller id.
        See :meth:`calibrate` for ``recall`` and ``probes``.
        """
        return self.search_leaves(
            queries, k, self.calibrate(queries, k, recall, probes).visits
        )

    def search_leaves(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Like :meth:`search`, but scan ``visits`` leaves per query, or more if needed to cover ``k`` other vectors."""
        return self._search(
            self._queries(queries), validate_integer(k, "k", at_least=1), visits
        ).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97, probes: int = 256
    ) -> Calibration:
        """Increase the number of leaves visited until ``recall`` is reached on up to ``probes`` sampled queries.

        The ground truth comes from a brute-force search for those queries.
        """
        validate_integer(k, "k", at_least=1)
        if not 0 < recall <= 1:
            raise BadArgument("recall must lie between 0 and 1")
        queries = self._queries(queries)
        sample_df = materialize(
            _sample_vectors(
                queries, validate_integer(probes, "probes", at_least=1), queries.count()
            )
        )
        ground_truth_df = (
            self._search(sample_df, k, visits=len(self.tree.centres))
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        vectors_by_id = dict(sample_df.collect())
        required_visits = []
        for query_id, leaves in ground_truth_df.collect():
            route = _route_query(
                self.tree,
                self.layout.sizes,
                np.array(vectors_by_id[query_id]),
                len(self.tree.centres),
                k,
            )
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(route.tolist(), start=1)
            }
            required_visits += [rank_by_leaf[leaf] for leaf in leaves]

        visits = 1
        while (
            measured_recall := (
                np.mean(np.array(required_visits) <= visits) if required_visits else 1.0
            )
        ) < recall:
            visits = math.ceil(visits * _WIDENING_FACTOR)
        return Calibration(visits, float(measured_recall))

    def _queries(self, queries: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(queries)
            .filter(F.size("vector") == self.tree.centres.shape[1])
            .distinct()
        )

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        tree = self.tree
        layout = self.layout
        dimension = self.tree.centres.shape[1]

        def route_to_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch, dimension)):
                    shards = layout.stops(
                        _route_query(tree, layout.sizes, query, visits, k)
                    )
                    yield batch.slice(row, 1).append_column(
                        "stops", to_list_array(shards, np.array([0, len(shards)]))
                    )

        routed_df = materialize(
            spread(queries, "vec_id").mapInArrow(route_to_shards, _ROUTES_SCHEMA)
        )
        routes_df = routed_df.select("vec_id", "vector", F.inline("stops"))
        # Salt hot shards: replicate each across several "lane" values so that no single task gets all its queries.
        salt_counts_df = materialize(
            routes_df.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
            )
        )
        salt_counts_df = broadcast_if_small(salt_counts_df, salt_counts_df.count())
        salted_queries_df = routes_df.join(salt_counts_df, "shard").selectExpr(
            "shard AS shard",
            "pmod(xxhash64(vec_id), lanes) AS lane",
            "vec_id",
            "vector",
            "leaves",
        )
        replicated_shards_df = self.rows.join(salt_counts_df, "shard").selectExpr(
            "shard",
            "explode(sequence(0, lanes - 1)) AS lane",
            "vec_id",
            "vector",
            "leaf",
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            salted_queries_df.groupBy("shard", "lane")
            .cogroup(replicated_shards_df.groupBy("shard", "lane"))
            .applyInArrow(
                lambda shard_queries, shard: _scan_leaves(
                    shard_queries, shard, dimension, k
                ),
                _HITS_SCHEMA,
            )
            .selectExpr(
                "query_id",
                "inline(arrays_zip(vec_ids, scores, leaves)) AS (vec_id, score, leaf)",
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
                "leaf",
            )
            .filter(F.col("rank") <= k)
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, **build_options: int
) -> DataFrame:
    """Run :meth:`VectorIndex.search` on vectors of mixed dimensions, building one index per dimension.

    Distance is undefined across dimensions, so a query's candidates are all other vectors of the same dimension.
    """
    vector_dims_df, query_dims_df = (
        _filter_valid_vectors(df).select(F.size("vector").alias("length")).distinct()
        for df in (vectors, queries)
    )

    def search_dimension(dimension: int) -> DataFrame:
        has_dimension = F.size("embedding") == dimension
        return VectorIndex.build(vectors.filter(has_dimension), **build_options).search(
            queries.filter(has_dimension), k
        )

    return union_by_name(
        search_dimension(dimension)
        for (dimension,) in vector_dims_df.intersect(query_dims_df).collect() or [(1,)]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "CAST(vec_id AS BIGINT)", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )


def _sample_vectors(vectors: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` out of ``total_rows`` vectors."""
    sample_key = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 40)) / (1 << 40)
    return (
        vectors.filter(sample_key * total_rows < 2 * max_rows + 50)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return flat(rows["vector"]).reshape(len(rows), dimension)


def _route_query(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, visits: int, k: int
) -> np.ndarray:
    """Return the query's first ``visits`` non-empty leaves, adding more until they contain over ``k`` vectors."""
    leaves, vector_count = [], 0
    for leaf in filter(sizes.item, tree.best_bins_first(query)):
        leaves.append(leaf)
        vector_count += sizes.item(leaf)
        if len(leaves) >= visits and vector_count > k:
            break
    return np.array(leaves, np.int32)


def _select_candidates(
    shard_queries: pa.Table, shard: pa.Table, vectors: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the rows in its requested leaves that may be among its ``k`` nearest.

    Each leaf is scored against a batch of queries with one matrix multiplication. That ranking is subject to
    rounding error, so every vector within the tolerance of the k-th nearest is kept as a candidate.
    """
    ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    squared_norms = np.square(vectors).sum(axis=1)
    slice_by_leaf = {
        leaf: slice(rows[0], rows[-1] + 1) for leaf, rows in groups(leaves)
    }
    for batch in shard_queries.to_batches(_QUERY_BATCH_SIZE):
        queries = _to_matrix(batch, vectors.shape[1])
        query_indices = counts_to_run_ids(list_sizes(batch["leaves"]))
        dot_products = np.empty((len(batch), len(ids)))
        is_visited = np.zeros((len(batch), len(ids)), np.bool_)
        for leaf, positions in groups(flat(batch["leaves"])):
            if leaf_slice := slice_by_leaf.get(leaf):
                dot_products[query_indices[positions], leaf_slice] = (
                    queries[query_indices[positions]] @ vectors[leaf_slice].T
                )
                is_visited[query_indices[positions], leaf_slice] = True
        for query_id, query, query_products, visited in zip(
            batch["vec_id"].to_numpy(), queries, dot_products, is_visited
        ):
            rows = np.flatnonzero(visited & (ids != query_id))
            if len(rows) > k:
                approx_scores = squared_norms[rows] - 2 * query_products[rows]
                tolerance = (
                    _ROUNDING_TOLERANCE
                    * len(query)
                    * (squared_norms[rows].max() + query @ query)
                )
                rows = rows[
                    ~(
                        approx_scores
                        > np.partition(approx_scores, k - 1)[k - 1] + tolerance
                    )
                ]
            yield rows


def _scan_leaves(
    shard_queries: pa.Table, shard: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within its requested leaves of the shard."""
    shard = shard.sort_by("leaf")
    vectors = _to_matrix(shard, dimension)
    ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    neighbour_rows = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for query, rows in zip(
        _to_matrix(shard_queries, dimension),
        _select_candidates(shard_queries, shard, vectors, k),
        strict=True,
    ):
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = np.lexsort((ids[rows], distances))[:k]
        neighbour_rows.append(rows[top_k])
        scores.append(distances[top_k])
    offsets = counts_to_offsets([len(top_k) for top_k in neighbour_rows[1:]])
    rows = np.concatenate(neighbour_rows)
    columns = {
        "vec_ids": ids[rows],
        "scores": np.concatenate(scores),
        "leaves": leaves[rows],
    }
    return pa.table(
        {
            "query_id": shard_queries["vec_id"],
            **{
                name: to_list_array(values, offsets) for name, values in columns.items()
            },
        }
    )
