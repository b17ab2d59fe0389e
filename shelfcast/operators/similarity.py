"""Approximate nearest-neighbor search for stores with a similar sales mix.

Every store sells the staples, so blocking on shared products would not prune any candidates. Instead,
each of several random projections sorts the stores by a weighted MinHash signature of their products.
Similar stores tend to have similar signatures and sort close together, so each projection is searched
only within small blocks. An exact search on a sample of stores determines whether more projections are needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.functions.arithmetic import div, total
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup, with_running_totals
from shelfcast.sources.scratch import materialize

_MATCH_SCHEMA = "branch_id BIGINT, peer_branch_id BIGINT, similarity DOUBLE"
_BLOCK_GROWTH = 2.5
_NUM_SAMPLED_PRODUCTS = 6
_PROJECTIONS_PER_STEP = 8
_MAX_STEPS = 16
_VALIDATION_SAMPLE_SIZE = 256
_PRODUCT_BATCH_SIZE = 2048


def build_sales_mix_vectors(sale: DataFrame, branch: DataFrame) -> DataFrame:
    """Build a sparse unit vector (``products``, ``weights``) from the positive sales of each store in ``branch``."""
    weights_sql = """
        aggregate(mix.units, 0D, (squares, units) -> squares + units * units,
                  squares -> transform(mix.units, units -> units / sqrt(squares)))
    """
    return (
        sale.filter("sale_count > 0")
        .groupBy(*SERIES_KEY)
        .agg(F.sum("sale_count").cast("double").alias("units"))
        .groupBy("branch_id")
        .agg(F.sort_array(F.collect_list(F.struct("product_id", "units"))).alias("mix"))
        .join(branch.select("branch_id"), "branch_id")
        .selectExpr(
            "branch_id", "mix.product_id AS products", f"{weights_sql} AS weights"
        )
    )


def _make_block_search(num_peers: int) -> Callable[[pa.Table], pa.Table]:
    """Return an ``applyInArrow`` function that finds the most similar peers of each query store in a block.

    The ``asks`` column flags query stores and ``answers`` flags candidate peers.
    """

    def search_block(block: pa.Table) -> pa.Table:
        ids, is_query, is_candidate = (
            block[name].to_numpy() for name in ("branch_id", "asks", "answers")
        )
        products = block["products"].combine_chunks()
        unique_products, col_indices = np.unique(
            products.flatten().to_numpy(), return_inverse=True
        )
        row_indices = np.repeat(
            np.arange(len(ids)), products.value_lengths().to_numpy()
        )
        weights = block["weights"].combine_chunks().flatten().to_numpy()

        candidates = np.flatnonzero(is_candidate)[np.argsort(ids[is_candidate])]
        similarities = np.zeros((is_query.sum(), len(candidates)))
        for start in range(0, len(unique_products), _PRODUCT_BATCH_SIZE):
            vectors = np.zeros(
                (len(ids), min(_PRODUCT_BATCH_SIZE, len(unique_products) - start))
            )
            in_batch = (col_indices >= start) & (
                col_indices < start + _PRODUCT_BATCH_SIZE
            )
            vectors[row_indices[in_batch], col_indices[in_batch] - start] = weights[
                in_batch
            ]
            similarities += vectors[is_query] @ vectors[candidates].T
        similarities[ids[is_query, None] == ids[candidates]] = 0
        top_indices = np.argpartition(
            -similarities, np.arange(min(num_peers, len(candidates))), axis=1
        )[:, :num_peers]
        return pa.table(
            {
                "branch_id": np.repeat(ids[is_query], top_indices.shape[1]),
                "peer_branch_id": ids[candidates][top_indices].ravel(),
                "similarity": np.minimum(
                    np.take_along_axis(similarities, top_indices, axis=1), 1
                ).ravel(),
            }
        )

    return search_block


def _select_top_matches(matches_df: DataFrame, num_peers: int) -> DataFrame:
    rank_window = Window.partitionBy("branch_id").orderBy(
        F.desc("similarity"), "peer_branch_id"
    )
    return (
        matches_df.filter("similarity > 0")
        .groupBy("branch_id", "peer_branch_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= num_peers)
        .select("branch_id", "place", "peer_branch_id", "similarity")
    )


def _search_projections(
    vectors_df: DataFrame,
    projection_ids: range,
    num_stores: int,
    num_blocks: int,
    num_peers: int,
) -> DataFrame:
    """Split each projection into ``num_blocks`` equal blocks and return the matches found within them."""
    # Weighted sampling that is consistent across stores: each product is ranked by an exponential random
    # variate shared by all stores, divided by the product's share of the store's squared norm.
    sampling_sql = """
        sort_array(zip_with(products, weights, (product, weight) -> struct(
            -ln((pmod(xxhash64(line, product), 1000000007) + 1) / 1000000008D) / (weight * weight) AS time,
            product AS product))).product
    """
    signatures_df = vectors_df.withColumn(
        "line", F.explode(F.lit(list(projection_ids)))
    ).select(
        "branch_id",
        "line",
        F.slice(F.expr(sampling_sql), 1, _NUM_SAMPLED_PRODUCTS).alias("draw"),
    )
    ranked_df = with_running_totals(
        materialize(signatures_df), ["line"], ["draw", "branch_id"], position=F.lit(1)
    )
    return (
        ranked_df.select(
            "branch_id",
            "line",
            div((F.col("position") - 1) * num_blocks, F.lit(num_stores)).alias("block"),
        )
        .join(vectors_df, "branch_id")
        .groupBy("line", "block")
        .applyInArrow(_make_block_search(num_peers), _MATCH_SCHEMA)
    )


def _search_exact_peers(
    queries_df: DataFrame, vectors_df: DataFrame, num_blocks: int, num_peers: int
) -> DataFrame:
    """Find the exact nearest peers of a bounded set of query stores by replicating them to every block."""
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    replicated_df = queries_df.withColumns(
        {"block": all_blocks, "answers": F.lit(False)}
    )
    candidates_df = vectors_df.withColumns(
        {"block": F.pmod(F.hash("branch_id"), F.lit(num_blocks)), "asks": F.lit(False)}
    )
    return _select_top_matches(
        union_by_name([replicated_df, candidates_df])
        .groupBy("block")
        .applyInArrow(_make_block_search(num_peers), _MATCH_SCHEMA),
        num_peers,
    )


def _fill_missing_peers(
    matches_df: DataFrame, vectors_df: DataFrame, num_peers: int
) -> DataFrame:
    """Add matches for stores whose assortment is so unusual that their blocks contained too few peers.

    Taking the top ``num_peers`` + 1 stores by weight for each of a store's products yields either enough
    candidates or all that exist.
    """
    incomplete_df = vectors_df.join(
        matches_df.filter(F.col("place") == num_peers), "branch_id", "left_anti"
    )
    if incomplete_df.isEmpty():
        return matches_df
    sellers_df = vectors_df.selectExpr(
        "branch_id AS peer_branch_id",
        "inline(arrays_zip(products, weights)) AS (product, weight)",
    )
    rank_window = Window.partitionBy("product").orderBy(
        F.desc("weight"), "peer_branch_id"
    )
    top_sellers_df = sellers_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= num_peers + 1)
    weight_maps_df = vectors_df.select(
        "branch_id", F.map_from_arrays("products", "weights")
    )
    terms_sql = "map_values(map_zip_with(mix, peer_mix, (product, mine, theirs) -> coalesce(mine * theirs, 0)))"
    cosine_sql = f"aggregate({terms_sql}, 0D, (sum, term) -> sum + term)"
    fallback_df = (
        join_skewed_lookup(
            incomplete_df.selectExpr("branch_id", "explode(products) AS product"),
            top_sellers_df,
            ["product"],
        )
        .filter("branch_id <> peer_branch_id")
        .select("branch_id", "peer_branch_id")
        .distinct()
        .join(weight_maps_df.toDF("branch_id", "mix"), "branch_id")
        .join(weight_maps_df.toDF("peer_branch_id", "peer_mix"), "peer_branch_id")
        .selectExpr(
            "branch_id", "peer_branch_id", f"least({cosine_sql}, 1D) AS similarity"
        )
    )
    return _select_top_matches(union_by_name([matches_df, fallback_df]), num_peers)


def similar_branches(
    sale: DataFrame,
    branch: DataFrame,
    peers: int = 3,
    quality: float = 0.98,
    block_size: int = 512,
) -> DataFrame:
    """Return each store's ``peers`` approximate nearest neighbors, with the exact cosine similarity of their sales mixes.

    Projections are added until the total similarity on a validation sample reaches ``quality`` times that
    of an exact search; ``RuntimeError`` is raised if it never does. Block size grows with the square root
    of the number of stores, up to ``block_size``.
    """
    validate_integer(peers, "peers", at_least=1)
    validate_integer(block_size, "block_size", at_least=2)
    vectors_df = materialize(build_sales_mix_vectors(sale, branch)).withColumns(
        {"asks": F.lit(True), "answers": F.lit(True)}
    )
    num_stores = max(vectors_df.count(), 1)
    num_blocks = math.ceil(
        num_stores / min(block_size, _BLOCK_GROWTH * math.sqrt(num_stores))
    )
    sample_df = materialize(
        vectors_df.orderBy(F.xxhash64("branch_id"), "branch_id").limit(
            _VALIDATION_SAMPLE_SIZE
        )
    )

    def score_on_sample(df: DataFrame) -> float:
        return (
            df.join(sample_df, "branch_id", "left_semi")
            .agg(total("similarity"))
            .first()[0]
        )

    exact_score = score_on_sample(
        _search_exact_peers(sample_df, vectors_df, num_blocks, peers)
    )
    previous_matches = []
    for step in range(_MAX_STEPS):
        projection_ids = range(
            step * _PROJECTIONS_PER_STEP, (step + 1) * _PROJECTIONS_PER_STEP
        )
        matches_df = _select_top_matches(
            union_by_name(
                [
                    *previous_matches,
                    _search_projections(
                        vectors_df, projection_ids, num_stores, num_blocks, peers
                    ),
                ]
            ),
            peers,
        )
        matches_df = _fill_missing_peers(materialize(matches_df), vectors_df, peers)
        if score_on_sample(matches_df) >= quality * exact_score * (1 - 1e-9):
            return matches_df
        previous_matches = [matches_df]
    raise RuntimeError(
        f"the search did not reach quality {quality}; try a larger block_size"
    )
