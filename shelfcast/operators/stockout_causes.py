"""Root cause analysis that attributes each stockout day to the delivery, centre, order or forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.packaging import filter_shippable
from shelfcast.operators.portions import PartitionPlan
from shelfcast.operators.series import (
    SERIES_KEY,
    series_day_window,
    filter_nonempty_shipments,
    daily_metrics_by_series,
)
from shelfcast.operators.skew import join_skewed_lookup, disable_broadcast

_STOCKOUT_KEY = ["out_date", *SERIES_KEY]
_CENTRE_STOCK_KEY = ["out_date", "centre_id", "product_id"]

# A stockout with no sales beyond the opening stock implies that the order was not delivered.
_DELIVERY_FAILED = "ordered_units > 0 AND sold_units <= opening_stock"
_CAUSE_EXPR = f"""
    CASE WHEN {_DELIVERY_FAILED} AND was_in_a_centre IS NULL THEN 'centre_empty'
         WHEN {_DELIVERY_FAILED} THEN 'not_delivered'
         WHEN sold_units < opening_stock + ordered_units THEN 'stock_loss'
         WHEN planned_units IS NULL THEN 'no_plan'
         WHEN opening_stock + ordered_units < planned_units THEN 'under_ordered'
         ELSE 'under_forecast' END
"""


def find_stockout_days(
    remain: DataFrame,
    sale: DataFrame,
    sales_plan: DataFrame,
    load_plan: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
) -> DataFrame:
    """Return each ``out_date`` on which a shippable series ended out of stock and has a count for the previous day.

    ``opening_stock`` is that count, floored at 0. ``planned_units`` is null if the day had no planned quantity.
    """
    day_window = series_day_window()
    previous_day_count = F.when(
        F.lag("day").over(day_window) == F.date_sub("day", 1),
        F.lag("counted").over(day_window),
    )
    sales = sale.filter("sale_count <> 0")
    orders = filter_nonempty_shipments(load_plan)
    stockout_days = (
        daily_metrics_by_series(
            remain=remain, sale=sales, sales_plan=sales_plan, load_plan=orders
        )
        .withColumn("evening_before", previous_day_count)
        .filter("counted <= 0 AND evening_before IS NOT NULL")
    )
    return filter_shippable(stockout_days, product, box_type).selectExpr(
        "day AS out_date",
        *SERIES_KEY,
        "greatest(evening_before, 0L) AS opening_stock",
        "coalesce(boxes, 0) * count_of_units AS ordered_units",
        "planned AS planned_units",
        "coalesce(sold, 0) AS sold_units",
    )


def with_stockout_causes(
    stockout_days: DataFrame, routes: DataFrame, centre_stock: DataFrame
) -> DataFrame:
    """Add the first matching ``cause`` to the output of :func:`find_stockout_days`, which is read twice:

    - ``centre_empty``: the delivery failed, and none of the store's centres had the product that day.
    - ``not_delivered``: the delivery failed although a centre had the product.
    - ``stock_loss``: sales were below opening stock plus ordered units, so the difference is shrinkage.
    - ``no_plan``: everything was sold, and the day had no sales plan to base an order on.
    - ``under_ordered``: opening stock plus ordered units did not cover the plan.
    - ``under_forecast``: the plan was covered, but was too low.
    """
    stock = centre_stock.withColumnRenamed("stock_date", "out_date")
    min_on_hand = F.min("on_hand_boxes").alias("held")
    available_stock = (
        PartitionPlan.of(stock, *_CENTRE_STOCK_KEY)
        .aggregate(stock, _CENTRE_STOCK_KEY, min_on_hand)
        .filter("held > 0")
    )
    store_centres = routes.select("branch_id", "centre_id").distinct()
    candidate_centres = join_skewed_lookup(
        stockout_days.filter(_DELIVERY_FAILED).select(_STOCKOUT_KEY),
        store_centres,
        ["branch_id"],
    )
    deliverable = (
        join_skewed_lookup(
            candidate_centres,
            disable_broadcast(available_stock),
            _CENTRE_STOCK_KEY,
            "left_semi",
        )
        .select(*_STOCKOUT_KEY, F.lit(True).alias("was_in_a_centre"))
        .distinct()
    )
    flagged_days = stockout_days.join(
        disable_broadcast(deliverable), _STOCKOUT_KEY, "left"
    )
    return flagged_days.selectExpr(*stockout_days.columns, f"{_CAUSE_EXPR} AS cause")


def leading_causes(causes: DataFrame) -> DataFrame:
    """Count and rank stockout days by ``cause`` for each store, each product and the whole chain.

    ``share`` is the cause's fraction of those days. ``place`` 1 is the most frequent cause, with ties broken by name.
    """
    level = "CASE 0 WHEN grouping(branch_id) THEN 'branch' WHEN grouping(product_id) THEN 'product' ELSE 'chain' END"
    group_window = Window.partitionBy("level", *SERIES_KEY)
    return (
        causes.groupingSets(
            [["branch_id", "cause"], ["product_id", "cause"], ["cause"]],
            *SERIES_KEY,
            "cause",
        )
        .agg(
            F.expr(f"{level} AS level"),
            F.count("*").alias("out_days"),
            F.max("out_date").alias("last_out_date"),
        )
        .select(
            "level",
            *SERIES_KEY,
            "cause",
            "out_days",
            "last_out_date",
            (F.col("out_days") / F.sum("out_days").over(group_window)).alias("share"),
            F.row_number()
            .over(group_window.orderBy(F.desc("out_days"), "cause"))
            .alias("place"),
        )
    )
