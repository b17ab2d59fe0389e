"""Cluster stores by the Jaccard similarity of their product assortments.

The result is exact, but avoids comparing all pairs of stores, or all pairs that share a product:

1. Stores with identical assortments are deduplicated into one node.
2. Two nodes are a candidate pair only if they share a signature built from their rarest products (prefix filtering).
3. When many nodes share a signature, each is first compared with a single pivot node. Nodes connected
   this way are never compared with each other, which keeps the cost linear for many near-duplicates.
4. A signature still shared by many unconnected nodes is extended with more products until few share it.
   Each signature therefore yields a bounded number of candidates per node, regardless of the store count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.functions.arithmetic import div, or_zero
from shelfcast.operators.components import connected_components, relabel
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup
from shelfcast.sources.scratch import materialize

_PRODUCTS_PER_CLASS = 12


def _get_store_assortments(sale: DataFrame, branch: DataFrame) -> DataFrame:
    """Return the ``products`` sold by each store in ``branch``, sorted rarest first."""
    store_products = materialize(
        sale.filter("sale_count > 0").select(SERIES_KEY).distinct()
    )
    store_counts = store_products.groupBy("product_id").agg(
        F.count("*").alias("stores")
    )
    return (
        join_skewed_lookup(store_products, store_counts, ["product_id"])
        .groupBy("branch_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("stores", "product_id")))[
                "product_id"
            ].alias("products")
        )
        .join(branch.select("branch_id"), "branch_id")
    )


def _hash_class_count(size: Column) -> Column:
    """Return the number of hash classes: a power of two that grows with ``size`` to keep the signature count linear."""
    return F.pow(
        F.lit(2), F.floor(F.log2(F.greatest(size / _PRODUCTS_PER_CLASS, F.lit(1.0))))
    ).cast("int")


def _init_signatures(nodes: DataFrame, percent: int) -> DataFrame:
    """Create an empty-prefix signature per node and hash class, with the products that can extend it in ``rest``.

    Products are hashed into classes, and two similar nodes share ``percent`` of their products in at least
    one class. Within that class, ``skips`` bounds how many of a node's products the other can lack. The smaller
    node determines the class count, so each node also gets signatures for that of its smallest possible match.
    """
    size = F.size("products")
    min_match_size = div(size * percent + 99, F.lit(100)).cast("int")
    return (
        nodes.withColumn(
            "classes",
            F.explode(
                F.array_distinct(
                    F.array(_hash_class_count(size), _hash_class_count(min_match_size))
                )
            ),
        )
        .select(
            "node",
            size.alias("size"),
            "classes",
            F.posexplode("products").alias("rarity", "product"),
        )
        .groupBy(
            "node",
            "size",
            F.xxhash64("classes", F.pmod(F.xxhash64("product"), "classes")).alias(
                "signature"
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("rarity", "product")))[
                "product"
            ].alias("members")
        )
        .selectExpr(
            "signature",
            "node",
            "size",
            "concat(members, array(NULL)) AS rest",
            f"int(size(members) * {100 - percent} div 100) AS skips",
        )
    )


def _extend_signatures(signatures: DataFrame, num_products: int) -> DataFrame:
    """Extend each signature by ``num_products`` products in every possible way and keep those shared by several nodes.

    Two similar nodes whose signatures hold their first common products will both append the next one, or
    the null sentinel that ends ``rest``, so there are no false negatives.
    """
    for _ in range(num_products):
        signatures = signatures.selectExpr(
            "*", "posexplode_outer(slice(rest, 1, skips + 1)) AS (skipped, product)"
        ).selectExpr(
            "xxhash64(signature, product) AS signature",
            "node",
            "size",
            "if(product IS NULL, NULL, slice(rest, skipped + 2, size(rest))) AS rest",
            "skips - skipped AS skips",
        )
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("signers"), F.min("node").alias("pivot")
    )
    return materialize(
        join_skewed_lookup(
            signatures, signature_stats.filter("signers > 1"), ["signature"]
        )
    )


def _linked(candidates: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return the distinct candidate pairs (``a``, ``b``) with a Jaccard similarity of at least ``percent`` percent."""
    intersection_size = F.size(F.array_intersect("products_a", "products_b"))
    return (
        candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .join(nodes.selectExpr("node AS a", "products AS products_a"), "a")
        .join(nodes.selectExpr("node AS b", "products AS products_b"), "b")
        .filter(
            intersection_size * (100 + percent)
            >= (F.size("products_a") + F.size("products_b")) * percent
        )
        .select("a", "b")
    )


def _with_components(signatures: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``component``, its signature's ``largest`` component, and the count of nodes outside that one."""
    members = relabel(
        signatures.withColumn("component", F.col("node")), "component", labels
    )
    signature_stats = (
        members.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
    )
    return join_skewed_lookup(members, signature_stats, ["signature"])


def _find_unresolved_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return pairs of similar size that share a signature and are not yet known to be connected.

    At least one node of each pair is outside the signature's largest component, so one side of the
    self-join is filtered to those nodes.
    """
    columns = ["signature", "node", "component", "size"]
    outside_largest = (
        members.filter("component <> largest")
        .select(columns)
        .toDF("signature", "b", "component_b", "size_b")
    )
    return (
        members.select(columns)
        .toDF("signature", "a", "component_a", "size_a")
        .join(outside_largest, "signature")
        .filter(
            f"component_a <> component_b AND 100L * least(size_a, size_b) >= {percent}L * greatest(size_a, size_b)"
        )
    )


def _generate_candidates(
    nodes: DataFrame, percent: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the component labels found through skewed signatures, and the candidate pairs still to be compared."""
    labels = nodes.selectExpr("node", "node AS label").limit(0)
    candidates = []
    signatures = _extend_signatures(_init_signatures(nodes, percent), 3)
    while True:
        signatures = _extend_signatures(signatures, 2)
        pivot_pairs = signatures.filter(F.col("signers") > skew_threshold).selectExpr(
            "pivot AS a", "node AS b"
        )
        if pivot_pairs.isEmpty():
            return labels, union_by_name(
                [
                    *candidates,
                    _find_unresolved_pairs(
                        _with_components(signatures, labels), percent
                    ),
                ]
            )
        labels = materialize(
            connected_components(
                _linked(pivot_pairs, nodes, percent).union(
                    labels.select("node", "label")
                )
            )
        )
        members = materialize(_with_components(signatures, labels))
        needs_extension = (F.col("outsiders") > skew_threshold) & F.col(
            "rest"
        ).isNotNull()
        candidates.append(
            _find_unresolved_pairs(members.filter(~needs_extension), percent)
        )
        signatures = members.filter(needs_extension)
        if signatures.isEmpty():
            return labels, union_by_name(candidates)


def assortment_groups(
    sale: DataFrame, branch: DataFrame, percent: int = 80, skew_threshold: int = 16
) -> DataFrame:
    """Group stores linked, directly or transitively, by a Jaccard similarity of at least ``percent`` percent.

    A group's id is its lowest ``branch_id``. ``skew_threshold`` is the number of nodes per signature above
    which steps 3 and 4 of the module docstring apply; it affects performance only.
    """
    # Below two thirds, a node could skip so many products that it would have thousands of signatures.
    if not 67 <= validate_integer(percent, "percent") <= 100:
        raise BadArgument(f"percent must be from 67 to 100, not {percent}")
    assortments = materialize(_get_store_assortments(sale, branch))
    nodes = materialize(
        assortments.groupBy("products").agg(F.min("branch_id").alias("node"))
    )

    labels, candidates = _generate_candidates(nodes, percent, skew_threshold)
    edges = _linked(candidates, nodes, percent)
    merged_labels = connected_components(
        relabel(relabel(edges, "a", labels), "b", labels)
    )

    stores = join_skewed_lookup(assortments, nodes, ["products"]).selectExpr(
        "branch_id", "size(products) AS product_count", "node"
    )
    members = materialize(
        branch.join(
            relabel(relabel(stores, "node", labels), "node", merged_labels),
            "branch_id",
            "left",
        ).select(
            "branch_id",
            or_zero("product_count").cast("bigint").alias("product_count"),
            F.coalesce("node", "branch_id").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("branch_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed_lookup(members, groups, ["component"]).drop("component")
