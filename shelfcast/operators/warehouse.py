"""Warehouse operators: picking totals, box sizes, short supply allocation and transfers between stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.functions.arithmetic import at_least_zero, div, prorate_with_remainder
from shelfcast.functions.boxes import how_many_boxes
from shelfcast.operators.packaging import IS_SHIPPABLE, filter_shippable, with_box_size
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    filter_nonempty_shipments,
)
from shelfcast.operators.skew import join_skewed_lookup, with_running_totals


def ordered_boxes(load_plan: DataFrame) -> DataFrame:
    """Return the boxes ordered per shipment date and series."""
    return aggregate_daily_metrics(
        load_plan=filter_nonempty_shipments(load_plan)
    ).selectExpr("day AS load_plan_date", *SERIES_KEY, "boxes AS ordered_boxes")


def picking_totals(
    load_plan: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Return daily box, unit and store counts for picking, rolled up by product, by box type and overall."""
    keys = ["load_plan_date", "box_type_id", "product_id"]
    level = "CASE WHEN box_type_id IS NULL THEN 'day' WHEN product_id IS NULL THEN 'box_type' ELSE 'product' END"
    return (
        with_box_size(filter_nonempty_shipments(load_plan), product, box_type, "inner")
        .filter(IS_SHIPPABLE)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.sum("load_plan_box_count").alias("box_count"),
            F.expr("sum(bigint(load_plan_box_count) * count_of_units) AS unit_count"),
            F.count_distinct("branch_id").alias("branch_count"),
        )
        .selectExpr(
            keys[0],
            f"{level} AS level",
            *keys[1:],
            "box_count",
            "unit_count",
            "branch_count",
        )
    )


def box_size_comparison(
    sales_plan: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Return the box count and rounding surplus from shipping each product's daily planned quantities in each box size.

    Identical quantities are pre-aggregated, so each size is evaluated only against a product's few distinct quantities.
    """
    box_sizes = (
        box_type.filter(IS_SHIPPABLE).agg(F.collect_set("count_of_units")).scalar()
    )
    current_sizes = product.join(box_type, "box_type_id", "left").selectExpr(
        "product_id", "count_of_units AS own_size"
    )
    return (
        aggregate_daily_metrics(sales_plan=sales_plan)
        .filter("planned > 0")
        .groupBy("product_id", "planned")
        .agg(F.count("*").alias("times"))
        .withColumn("sizes", box_sizes)
        .withColumn("count_of_units", F.explode("sizes"))
        .groupBy("product_id", "count_of_units")
        .agg(
            F.sum(F.col("planned") * F.col("times")).alias("need_units"),
            F.sum(how_many_boxes("planned") * F.col("times")).alias("box_count"),
        )
        .join(current_sizes, "product_id")
        .selectExpr(
            "product_id",
            "count_of_units",
            "need_units",
            "box_count",
            "box_count * count_of_units - need_units AS surplus_units",
            "count_of_units <=> own_size AS is_current",
        )
    )


def allocate_proportionally(
    requests: DataFrame,
    pools: DataFrame,
    pool_key: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Add ``granted_boxes`` to requests for ``ordered_boxes``, using the largest remainder method.

    ``pools`` holds each pool's total ``ordered`` and its ``supply``, which must not exceed that total. Each request
    gets its proportional share rounded down, and the leftover boxes go to the largest remainders.
    """
    quotient, remainder = prorate_with_remainder("supply", "ordered_boxes", "ordered")
    shares = join_skewed_lookup(requests, pools, pool_key).withColumns(
        {"whole": quotient, "fraction": remainder}
    )
    ranked = with_running_totals(
        shares, pool_key, [F.desc("fraction"), *tie_break], place=F.lit(1)
    )
    leftover_boxes = ranked.groupBy(*pool_key).agg(
        (F.max("supply") - F.sum("whole")).alias("left_over")
    )
    return join_skewed_lookup(ranked, leftover_boxes, pool_key).selectExpr(
        *requests.columns, "whole + int(place <= left_over) AS granted_boxes"
    )


def short_supply_allocation(
    load_plan: DataFrame, supply_percent: int = 80
) -> DataFrame:
    """Allocate whole boxes to stores proportionally when only ``supply_percent`` of the ordered total is available."""
    if validate_integer(supply_percent, "supply_percent", at_least=0) > 100:
        raise BadArgument(f"supply_percent must be at most 100, not {supply_percent}")
    pool_key = ["load_plan_date", "product_id"]
    pools = (
        filter_nonempty_shipments(load_plan)
        .groupBy(*pool_key)
        .agg(F.sum("load_plan_box_count").alias("ordered"))
        .withColumn(
            "supply",
            prorate_with_remainder("ordered", F.lit(supply_percent), F.lit(100))[0],
        )
    )
    return allocate_proportionally(
        ordered_boxes(load_plan), pools, pool_key, ["branch_id"]
    )


def surplus_transfers(
    requirement: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Match stores' surplus whole boxes to other stores' shortfalls, largest first on both sides.

    ``requirement`` holds each series' ``demand`` and ``stock``. Per product, running totals assign each sender
    and each receiver an interval of box numbers. A transfer ends at every interval boundary on either side,
    so there are no more transfers than stores, and senders are never cross joined with receivers.
    """
    imbalances = (
        filter_shippable(requirement, product, box_type)
        .withColumn("need", at_least_zero("demand") - F.col("stock"))
        .withColumn("gives", F.col("need") < 0)
        .withColumn(
            "boxes",
            F.greatest(div(-F.col("need"), "count_of_units"), how_many_boxes("need")),
        )
        .filter("boxes > 0")
        .select(*SERIES_KEY, "gives", "boxes")
    )
    intervals = with_running_totals(
        imbalances,
        ["product_id", "gives"],
        [F.desc("boxes"), "branch_id"],
        last_box="boxes",
        turn=F.lit(1),
    )
    boundaries = intervals.groupBy("product_id", "last_box").agg(
        F.count_if("gives").alias("giver_ends"),
        F.count_if(~F.col("gives")).alias("taker_ends"),
    )
    rank_pairs = with_running_totals(
        boundaries,
        ["product_id"],
        ["last_box"],
        givers_done="giver_ends",
        takers_done="taker_ends",
    ).selectExpr(
        "product_id",
        "last_box",
        "givers_done - giver_ends + 1 AS giver",
        "takers_done - taker_ends + 1 AS taker",
    )
    senders = intervals.filter("gives").selectExpr(
        "product_id",
        "turn AS giver",
        "branch_id AS from_branch_id",
        "last_box - boxes AS given_before",
    )
    receivers = intervals.filter("NOT gives").selectExpr(
        "product_id",
        "turn AS taker",
        "branch_id AS to_branch_id",
        "last_box - boxes AS taken_before",
    )
    return (
        join_skewed_lookup(
            join_skewed_lookup(rank_pairs, senders, ["product_id", "giver"]),
            receivers,
            ["product_id", "taker"],
        )
        .withColumn(
            "box_count", F.expr("last_box - greatest(given_before, taken_before)")
        )
        .select("product_id", "from_branch_id", "to_branch_id", "box_count")
    )
