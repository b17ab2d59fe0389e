import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument
from shelfcast.llm import neighbours
from shelfcast.llm.kmeans_tree import KMeansTree
from shelfcast.llm.neighbours import VectorIndex, find_nearest_neighbours
from shelfcast.llm.queries import nearest_vectors
from tests.llm.support import read_stored_rows
from tests.support import data_dir, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(result_df, rows, query_ids, k=10):
    """Return recall@k, asserting that each query has ``k`` correctly ranked rows with exact distances."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    matches_by_query, hits = defaultdict(list), 0
    for query_id, *row in collect_sorted_rows(result_df):
        matches_by_query[query_id].append(row)
    assert sorted(matches_by_query) == sorted(query_ids)
    for query_id, matches in matches_by_query.items():
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids == query_id], axis=1))
        )
        del distances[query_id]
        assert [
            rank for rank, *_ in sorted(matches, key=lambda row: row[::-1])
        ] == list(range(1, k + 1))
        assert all(
            math.isclose(score, distances[vec_id], rel_tol=1e-12)
            for _, vec_id, score in matches
        )
        hits += len(
            {row[1] for row in matches}
            & set(sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:k])
        )
    return hits / (k * len(matches_by_query))


def test_stored_embeddings_meet_recall_target(spark):
    rows = read_stored_rows("sf0.1", "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            nearest_vectors(spark, data_dir("sf0.1")), rows, range(0, len(rows), 100)
        )
        >= 0.95
    )


def test_calibration_holds_for_held_out_queries_and_duplicates_do_not_skew_shards(
    spark, many_partitions, monkeypatch
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=4500)] * 4 + rng.normal(
        size=(4500, 12)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    index = VectorIndex.build(vectors_df, sample_rows=1500, shard_rows=200)
    shard_sizes = [size for _, size in index.rows.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 4500 and max(shard_sizes) < 500

    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 30)
    visits, measured_recall = index.calibrate(
        vectors_df.filter("vec_id % 10 = 1"), probes=150
    )
    assert measured_recall >= 0.97 and visits < np.count_nonzero(index.layout.sizes) / 5
    held_out_df = vectors_df.filter("vec_id % 20 = 0")
    one_leaf_recall, calibrated_recall = (
        compute_recall(
            index.search_leaves(held_out_df, 10, n), rows, range(0, 4500, 20)
        )
        for n in (1, visits)
    )
    assert one_leaf_recall < 0.9 <= calibrated_recall


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (5, [4.0, 4.0]),
        (5, [4.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, start=100)]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["leaf", "vector", "rank"], F.lit("mine"))
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 100"), leaf_size=1
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 5, 5.0),
        (0, 4, 5, 5.0),
    ]


def test_searches_vectors_of_each_dimension_separately(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, enumerate([[1.0], [2.0], [4.0], [1.0, 0.0], [4.0, 4.0]])
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 3)")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 3.0),
        (3, 1, 4, 5.0),
    ]
    with pytest.raises(BadArgument, match="one length"):
        VectorIndex.build(vectors_df)


def test_search_is_numerically_stable_far_from_the_origin(spark):
    rows = list(
        enumerate((1e9 + np.random.default_rng(2).normal(size=(400, 8))).tolist())
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    exhaustive_df = VectorIndex.build(vectors_df).search_leaves(
        vectors_df.filter("vec_id < 150"), 10, visits=400
    )
    assert compute_recall(exhaustive_df, rows, range(150)) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == 0


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    sample = np.random.default_rng(1).normal(size=(600, 5))
    tree = KMeansTree.fit(sample, branching=4, leaf_size=10)
    leaves = tree.leaves_of(sample)
    assert np.bincount(leaves).max() < 20
    for vector, leaf in zip(sample[:50], leaves):
        order = list(tree.best_bins_first(vector))
        assert order[0] == leaf and sorted(order) == [
            node for node, children in enumerate(tree.children) if not children
        ]
