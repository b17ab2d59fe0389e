"""Market basket analysis on receipts: product co-occurrence and product reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.functions.dates import plan_week_start
from shelfcast.operators.series import union_by_name
from shelfcast.operators.skew import join_skewed_lookup, spread
from shelfcast.sources.scratch import materialize

_PAIR_KEY = ["product_a", "product_b"]


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(F.sum("receipts").alias("receipts"))


def _count_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Count product pairs with map-side aggregation, so only partial counts are shuffled."""
    return _sum_pair_counts(
        baskets.select(
            "receipts",
            "products",
            F.posexplode("products").alias("position", "product_a"),
        ).withColumn(
            "product_b",
            F.expr("explode(slice(products, position + 2, size(products)))"),
        )
    )


def _add_long_basket_counts(
    short_pairs: DataFrame, baskets: DataFrame, min_receipts: int, tile_size: int
) -> DataFrame:
    """Add long baskets to the counts of all pairs that can reach ``min_receipts``.

    A product on fewer than ``min_receipts`` long receipts can only qualify in pairs that also occur on a short
    receipt. Those are already in ``short_pairs`` and are looked up with a join, so a single huge receipt causes
    no pair explosion. Only products that are frequent on long receipts are paired, in tiles of ``tile_size``.
    """
    items = baskets.select(
        "basket", "receipts", F.explode("products").alias("product_id")
    )
    frequency_flags = items.groupBy("product_id").agg(
        (F.sum("receipts") >= min_receipts).alias("recurs")
    )
    items = materialize(join_skewed_lookup(items, frequency_flags, ["product_id"]))

    tiles = (
        items.filter("recurs")
        .withColumn(
            "tile",
            F.expr(
                f"row_number() OVER (PARTITION BY basket ORDER BY product_id) div {tile_size}"
            ),
        )
        .groupBy("basket", "receipts", "tile")
        .agg(F.collect_list("product_id").alias("products"))
    )
    later_tiles = tiles.selectExpr(
        "basket",
        "tile AS later_tile",
        "products AS partners",
        "explode(sequence(0, tile)) AS tile",
    )
    frequent_product_pairs = (
        spread(
            tiles.join(later_tiles, ["basket", "tile"]), "basket", "tile", "later_tile"
        )
        .withColumn("product_a", F.explode("products"))
        .withColumn("product_b", F.explode("partners"))
        .filter("product_a < product_b")
    )

    # Look up each pair by its rare product, or by the lower id if both are rare, so it is counted once.
    both_directions = "inline(array(struct(product_a, product_b), struct(product_b AS product_a, product_a AS product_b)))"
    partners = items.selectExpr(
        "basket", "product_id AS partner", "recurs AS partner_recurs"
    )
    rare_product_pairs = (
        short_pairs.selectExpr(
            *_PAIR_KEY, f"{both_directions} AS (product_id, partner)"
        )
        .join(items.filter("NOT recurs"), "product_id")
        .join(partners, ["basket", "partner"])
        .filter("partner_recurs OR product_id < partner")
    )
    pair_dfs = (short_pairs, frequent_product_pairs, rare_product_pairs)
    return _sum_pair_counts(
        union_by_name(df.select(*_PAIR_KEY, "receipts") for df in pair_dfs)
    )


def companion_products(
    lines: DataFrame, min_receipts: int = 5, short_basket: int = 32
) -> DataFrame:
    """Return the product pairs that co-occur on at least ``min_receipts`` receipts, with their lift.

    Receipts with the same products are first deduplicated into one weighted basket. Counts are exact
    for receipts of any size; the ``short_basket`` size threshold only affects the counting strategy.
    """
    validate_integer(min_receipts, "min_receipts", at_least=1)
    validate_integer(short_basket, "short_basket", at_least=1)
    baskets = materialize(
        lines.filter("product_id IS NOT NULL AND quantity > 0")
        .groupBy("receipt_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(F.min("receipt_id").alias("basket"), F.count("*").alias("receipts"))
    )
    pairs = _count_short_basket_pairs(
        baskets.filter(F.size("products") <= short_basket)
    )
    long_baskets = baskets.filter(F.size("products") > short_basket)
    if not long_baskets.isEmpty():
        pairs = _add_long_basket_counts(
            materialize(pairs), long_baskets, min_receipts, short_basket
        )

    product_counts = (
        baskets.select(F.explode("products").alias("product"), "receipts")
        .groupBy("product")
        .sum("receipts")
    )
    frequent_pairs = pairs.filter(F.col("receipts") >= min_receipts).withColumnRenamed(
        "receipts", "together"
    )
    total_receipts = baskets.agg(F.sum("receipts").cast("double")).scalar()
    return (
        frequent_pairs.join(product_counts.toDF("product_a", "receipts_a"), "product_a")
        .join(product_counts.toDF("product_b", "receipts_b"), "product_b")
        .select(*_PAIR_KEY, "together", "receipts_a", "receipts_b")
        .withColumn(
            "lift",
            F.col("together")
            * total_receipts
            / F.expr("double(receipts_a) * receipts_b"),
        )
    )


def reach_sketches(lines: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Build theta sketches of the distinct stores and receipts per product and ``day``.

    A sketch keeps the 2 ** ``log2_entries`` smallest hashes. It is exact up to that many ids, has about
    1% error beyond that, and is unaffected by row order or duplicate lines.
    """
    return (
        lines.filter("product_id IS NOT NULL AND sold_at IS NOT NULL AND quantity > 0")
        .groupBy("product_id", F.to_date("sold_at").alias("day"))
        .agg(
            F.theta_sketch_agg("branch_id", log2_entries).alias("branches"),
            F.theta_sketch_agg("receipt_id", log2_entries).alias("receipts"),
        )
    )


def estimate_product_reach(sketches: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Estimate distinct store and receipt counts per product, by day and by plan week, from :func:`reach_sketches`."""
    daily = sketches.withColumnRenamed("day", "period_start").withColumn(
        "period", F.lit("day")
    )
    weekly = (
        sketches.groupBy("product_id", plan_week_start("day").alias("period_start"))
        .agg(
            *(
                F.theta_union_agg(name, log2_entries).alias(name)
                for name in ("branches", "receipts")
            )
        )
        .withColumn("period", F.lit("week"))
    )
    return union_by_name([daily, weekly]).select(
        "product_id",
        "period",
        "period_start",
        F.theta_sketch_estimate("branches").alias("branch_count"),
        F.theta_sketch_estimate("receipts").alias("receipt_count"),
    )
