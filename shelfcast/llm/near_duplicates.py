"""Cluster near-duplicate documents using LSH banding of min-max hash signatures.

Documents with identical shingle sets are deduplicated first. The rest become candidates if they share a
bucket, and every candidate pair is verified against the full shingle sets. Small buckets emit all of their pairs.
Oversized buckets do not; their documents go through an exact similarity join in two steps:

1. Two similar sets must share one of their rarest shingles (the prefix and position filters of Xiao,
   Wang, Lin and Yu, 2008). For each such shingle, all documents are compared with a hub, the most typical one.
   This connects most of a large cluster with a number of comparisons linear in its size.
2. Only pairs that are still in different components and pass the filters are compared. Texts generated
   from the same template share even their rarest shingles, so a bitmap filter (Sandes, Teodoro and Melo, 2020) is
   evaluated in the join condition, and the pairs it rejects are never materialized.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.llm.arrays import to_list_array, counts_to_offsets, counts_to_run_ids
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.minmax_hash import MinMaxHash, build_shingle_sets
from shelfcast.llm.tasks import Columns, select_id_and_text, map_texts
from shelfcast.operators.skew import broadcast_if_small, join_skewed_lookup
from shelfcast.sources.scratch import materialize

# Number of 64-bit words in a set's bitmap, enough to detect differences of up to about 400 shingles.
_BITMAP_WORDS = 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    crowd: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. LSH misses
    a pair exactly at the threshold with a probability of about ``miss_rate``, and more similar pairs far less often.
    Buckets with more than ``crowd`` documents use the exact similarity join described above, which misses no edges.

    Null or blank texts have no shingles and no edges. Texts are never truncated. Rows with a null
    id are dropped. Rows with the same id each produce an output row and belong to the same component. Other columns
    are ignored, and empty input produces an empty result.
    """
    validate_integer(shingle_words, "shingle_words", at_least=1)
    validate_integer(crowd, "crowd", at_least=1)
    if not (0 < similarity <= 1 and 0 < miss_rate < 1):
        raise BadArgument("similarity and miss_rate must lie between 0 and 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")

    signatures_df = materialize(
        _compute_signatures(
            docs, shingle_words, MinMaxHash.for_threshold(similarity, miss_rate)
        )
    )
    non_empty_df = signatures_df.filter("n_shingles > 0")
    canonical_df = non_empty_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    doc_buckets_df = canonical_df.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_members_df = materialize(
        join_skewed_lookup(
            doc_buckets_df,
            doc_buckets_df.groupBy("bucket").count().filter("count > 1"),
            ["bucket"],
        )
    )

    candidates_df = materialize(
        bucket_members_df.groupBy("doc_id").agg(
            (F.max("count") > crowd).alias("crowded")
        )
    )
    candidate_docs_df = docs.join(
        broadcast_if_small(candidates_df, candidates_df.count()), "doc_id"
    )
    shingle_sets_df = materialize(
        _build_shingle_sets_with_bitmaps(candidate_docs_df, shingle_words)
    )
    prefixes_df = materialize(
        _select_prefix_shingles(shingle_sets_df.filter("crowded"), threshold)
    )

    initial_pairs_df = _small_bucket_pairs(
        bucket_members_df.filter(F.col("count") <= crowd)
    ).union(_pairs_with_hubs(prefixes_df))
    components_df = find_connected_components(
        _confirm(initial_pairs_df, shingle_sets_df, threshold)
    )
    cross_edges_df = _confirm(
        _pairs_across_components(
            prefixes_df, components_df, shingle_sets_df, threshold
        ),
        shingle_sets_df,
        threshold,
    )
    exact_duplicates_df = join_skewed_lookup(
        non_empty_df,
        canonical_df.selectExpr("fingerprint", "doc_id AS original"),
        ["fingerprint"],
    )
    components_df = find_connected_components(
        cross_edges_df.union(components_df).union(
            exact_duplicates_df.select("doc_id", "original")
        )
    )
    return (
        signatures_df.join(components_df.toDF("doc_id", "root"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each cluster found by :func:`near_duplicates`.

    The row with the smallest id is kept. If several rows have that id, the one with the longest text is kept.
    """
    kept_ids_df = (
        near_duplicates(docs, shingle_words, similarity).filter("kept").select("doc_id")
    )
    longest_text_window = Window.partitionBy("doc_id").orderBy(
        F.length("row.text").desc(), "row.text"
    )
    return (
        docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(kept_ids_df, "doc_id", "left_semi")
        .withColumn("place", F.row_number().over(longest_text_window))
        .filter("place = 1")
        .select("row.*")
    )


def _compute_fingerprints(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _compute_signatures(
    docs: DataFrame, shingle_size: int, hasher: MinMaxHash
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], shingle_size)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        buckets = hasher.buckets(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "fingerprint": _compute_fingerprints(shingle_sets),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64),
                counts_to_offsets(hasher.bands * (sizes > 0)),
            ),
        }

    return map_texts(
        docs,
        process_batch,
        "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>",
    )


def _build_shingle_sets_with_bitmaps(docs: DataFrame, shingle_size: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], shingle_size)
        sizes = [len(shingle_set) for shingle_set in shingle_sets]
        shingles = np.concatenate(shingle_sets)
        return {
            "doc_id": batch["doc_id"],
            "crowded": batch["crowded"],
            "fingerprint": _compute_fingerprints(shingle_sets),
            "size": sizes,
            "shingles": to_list_array(
                shingles.view(np.int64), counts_to_offsets(sizes)
            ),
            "bitmap": _build_bitmaps(shingles, sizes),
        }

    schema = "doc_id BIGINT, crowded BOOLEAN, fingerprint BINARY, size BIGINT, shingles ARRAY<BIGINT>"
    return map_texts(
        docs, process_batch, f"{schema}, bitmap ARRAY<BIGINT>"
    ).dropDuplicates(["doc_id", "fingerprint"])


def _build_bitmaps(shingles: np.ndarray, sizes: list[int]) -> pa.Array:
    """Build one bitmap per set by toggling one bit for each shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * _BITMAP_WORDS
    toggle_counts = np.bincount(
        counts_to_run_ids(sizes) * num_bits + (shingles % num_bits).astype(np.int64),
        minlength=len(sizes) * num_bits,
    )
    return to_list_array(
        np.packbits(toggle_counts % 2).view(np.int64),
        np.arange(len(sizes) + 1) * _BITMAP_WORDS,
    )


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``pairs`` (``a``, ``b``) whose exact Jaccard similarity is at least ``threshold``."""
    sets = sets.select("doc_id", "size", "shingles")
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    total_size = F.col("size_a") + F.col("size_b")
    pairs_with_a_df = join_skewed_lookup(
        pairs.distinct(), sets.toDF("a", "size_a", "shingles_a"), ["a"]
    )
    return (
        join_skewed_lookup(
            pairs_with_a_df, sets.toDF("b", "size_b", "shingles_b"), ["b"]
        )
        .filter(
            intersection_size * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )
        .select("a", "b")
    )


def _small_bucket_pairs(bucket_members_df: DataFrame) -> DataFrame:
    return (
        bucket_members_df.groupBy("bucket")
        .agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
        .selectExpr("ids", "posexplode(ids) AS (place, a)")
        .selectExpr("a", "explode(slice(ids, place + 2, size(ids))) AS b")
    )


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    If ``shingle`` is the rarest shared one, the overlap is at most the number of the set's shingles that are at
    least as frequent. This gives ``reach``, an upper bound on the other set's size.
    """
    shingles_df = sets.selectExpr(
        "doc_id", "hash(fingerprint) AS text", "size", "explode(shingles) AS shingle"
    )
    shared_shingles_df = join_skewed_lookup(
        shingles_df,
        shingles_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
    )
    frequency_window = Window.partitionBy("doc_id", "text").orderBy(
        F.desc("count"), "shingle"
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        shared_shingles_df.withColumn(
            "overlap", F.row_number().over(frequency_window).cast("long")
        )
        .filter(f"overlap * {denominator} >= size * {numerator}")
        .selectExpr(
            "shingle",
            "doc_id",
            "text",
            "size",
            f"overlap * {numerator + denominator} DIV {numerator} - size AS reach",
        )
    )


def _pairs_with_hubs(prefixes_df: DataFrame) -> DataFrame:
    """Pair each set with its shingle's hub (the set with the lowest ``size / reach``), subject to the size bounds."""
    hub_sort_key = F.struct(
        (F.col("size") / F.col("reach")).alias("rank"), "doc_id", "size", "reach"
    )
    hubs_df = (
        prefixes_df.filter("size <= reach")
        .groupBy("shingle")
        .agg(F.min(hub_sort_key).alias("hub"))
    )
    return (
        join_skewed_lookup(prefixes_df, hubs_df, ["shingle"])
        .filter("doc_id <> hub.doc_id AND size <= hub.reach AND hub.size <= reach")
        .selectExpr("hub.doc_id AS a", "doc_id AS b")
    )


def _pairs_across_components(
    prefixes_df: DataFrame,
    components_df: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the cross-component pairs that pass all filters. ``a`` has the smaller set, with ties broken by root.

    Each set is first joined to one summary row per component, so members of the same component are never compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    # Non-nullable scalar columns keep the generated join code small enough for the JVM to compile it.
    bitmap_cols = [f"bits_{i}" for i in range(_BITMAP_WORDS)]
    bitmap_exprs = (
        f"coalesce(bitmap[{i}], 0) AS {name}" for i, name in enumerate(bitmap_cols)
    )
    members_df = (
        sets.filter("crowded")
        .join(components_df.toDF("doc_id", "root"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "hash(fingerprint) AS text",
            "coalesce(root, doc_id) AS root",
            *bitmap_exprs,
        )
    )
    probe_df = prefixes_df.join(members_df, ["doc_id", "text"]).select(
        "shingle", "root", "doc_id", "size", "reach", *bitmap_cols
    )
    index_df = probe_df.filter("size <= reach").toDF(
        "shingle", *(f"{name}_a" for name in probe_df.columns[1:])
    )
    summaries_df = index_df.groupBy("shingle", "root_a").agg(
        F.min("size_a").alias("size_a"),
        F.max("reach_a").alias("reach_a"),
        *(
            F.expr(f"coalesce(bit_and({name}_a), 0) AS {name}_a")
            for name in bitmap_cols
        ),
        *(
            F.expr(
                f"coalesce(bit_and({name}_a) | ~bit_or({name}_a), 0) AS {name}_agreed"
            )
            for name in bitmap_cols
        ),
    )

    def build_filter_condition(bit_diff_template: str) -> str:
        hamming_distance = " + ".join(
            f"bit_count({bit_diff_template.format(name)})" for name in bitmap_cols
        )
        return f"""
            root <> root_a AND (size_a < size OR size_a = size AND root_a < root)
            AND size <= reach_a AND size_a <= reach AND ({hamming_distance}) * {numerator + denominator}L <= size * {2 * (denominator - numerator)}
        """

    candidate_components_df = join_skewed_lookup(
        probe_df, summaries_df, ["shingle"]
    ).filter(build_filter_condition("({0} ^ {0}_a) & {0}_agreed"))
    pairs_df = candidate_components_df.select(*probe_df.columns, "root_a").join(
        index_df, ["shingle", "root_a"]
    )
    return pairs_df.filter(build_filter_condition("{0} ^ {0}_a")).selectExpr(
        "doc_id_a AS a", "doc_id AS b"
    )
