"""Single-day allocation, multi-day replenishment and purchase planning for multiple distribution centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import Period
from shelfcast.functions.arithmetic import at_least_zero, total
from shelfcast.functions.boxes import how_many_boxes
from shelfcast.operators.allocation import (
    SKEW_THRESHOLD,
    ORDER,
    CentreSupply,
    rank_centres_by_distance,
)
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup, disable_broadcast
from shelfcast.sources.scratch import materialize


def filter_valid_routes(centre_route: DataFrame, centre: DataFrame) -> DataFrame:
    """Return the routes that start at a known centre and have a non-null ``distance``."""
    routes = centre_route.filter("distance_km IS NOT NULL").withColumnRenamed(
        "distance_km", "distance"
    )
    return join_skewed_lookup(
        routes, centre.select("centre_id"), ["centre_id"], "left_semi"
    )


def prepare_daily_limits(
    centre_stock: DataFrame, centre_capacity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rename both tables' columns to the schema expected by :func:`distribute_over_centres` and :func:`replenish`."""
    return (
        centre_stock.withColumnsRenamed(
            {"stock_date": "load_plan_date", "on_hand_boxes": "box_count"}
        ),
        centre_capacity.withColumnsRenamed(
            {"capacity_date": "load_plan_date", "limit_boxes": "box_count"}
        ),
    )


def distribute_over_centres(
    orders: DataFrame,
    routes: DataFrame,
    centre_stock: DataFrame,
    centre_capacity: DataFrame,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Allocate each store's ordered boxes across centres. Each date is allocated independently.

    - ``orders``: ``ordered_boxes`` per ``load_plan_date`` and series.
    - ``routes``: the few ``centre_id`` values that can supply each ``branch_id``, with their ``distance``.
    - ``centre_stock``: the ``box_count`` on hand per ``load_plan_date``, ``centre_id`` and ``product_id``.
    - ``centre_capacity``: the outbound ``box_count`` limit per ``load_plan_date`` and ``centre_id``.

    Orders go to the store's nearest centre first, and any unfilled quantity falls back to the next nearest; see
    :mod:`shelfcast.operators.allocation` for the rules. Boxes are returned with a null ``centre_id`` only if each of
    the store's centres has run out of the product or of capacity. ``choice`` is 1 for the nearest centre.
    """
    routed_orders = materialize(
        orders.filter("ordered_boxes > 0").join(
            rank_centres_by_distance(routes), "branch_id", "left"
        )
    )
    return CentreSupply.within_reach(
        routed_orders, centre_stock, centre_capacity
    ).serve(routed_orders, crowd)


def collect_daily_demands(sales_plan: DataFrame, period: Period) -> DataFrame:
    """Return a ``demands`` array of daily planned units, floored at 0, for each series with a plan row in ``period``."""
    daily_totals = (
        F.expr(f"sum(if(sale_plan_date = DATE '{day}', sale_plan_count, 0))")
        for day in period.dates()
    )
    planned = sales_plan.filter(period.holds("sale_plan_date"))
    return planned.groupBy(*SERIES_KEY).agg(
        F.array(*map(at_least_zero, daily_totals)).alias("demands")
    )


def replenish(
    series: DataFrame,
    routes: DataFrame,
    centre_stock: DataFrame,
    centre_capacity: DataFrame,
    period: Period,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Simulate ordering and shipping for each day of ``period``, carrying the resulting stock into the next day.

    ``series`` needs ``demands`` from :func:`collect_daily_demands`, the initial ``stock`` and a positive
    ``count_of_units``. Each day, a series orders the fewest boxes that, with its ``opening_stock``, cover its
    ``demand``. These ``ordered_boxes`` are allocated as in :func:`distribute_over_centres`. Unmet demand is lost,
    not backordered.

    Returns one row per date and series. ``sent`` maps each centre that ships to its box count, and ``shipped_units``
    is the total in units.
    """
    state = materialize(
        series.join(rank_centres_by_distance(routes), "branch_id", "left")
    )
    potential_orders = state.withColumn(
        "load_plan_date", F.explode(F.lit(period.dates()))
    )
    supply = CentreSupply.within_reach(potential_orders, centre_stock, centre_capacity)
    daily_results = []
    for offset, day in enumerate(period.dates()):
        orders = state.selectExpr(
            f"DATE '{day}' AS load_plan_date",
            *SERIES_KEY,
            "centres",
            "count_of_units",
            "demands",
            f"demands[{offset}] AS demand",
            "stock AS opening_stock",
        ).withColumn("ordered_boxes", how_many_boxes("demand - opening_stock"))
        shipments = (
            supply.on(day)
            .serve(orders, crowd)
            .filter("centre_id IS NOT NULL")
            .groupBy(*SERIES_KEY)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(centre_id, box_count))) AS sent"
                ),
                F.sum("box_count").alias("shipped_boxes"),
            )
        )
        day_result = materialize(
            orders.join(disable_broadcast(shipments), SERIES_KEY, "left")
            .fillna(0, "shipped_boxes")
            .withColumn("shipped_units", F.expr("shipped_boxes * count_of_units"))
        )
        daily_results.append(day_result.drop("demands"))
        state = day_result.withColumn(
            "stock", at_least_zero(F.expr("opening_stock + shipped_units - demand"))
        )
    return union_by_name(daily_results)


def explode_shipments_by_centre(replenishment: DataFrame) -> DataFrame:
    """Explode the output of :func:`replenish` to one row per centre of the store, or a null-centre row if it has none."""
    return replenishment.withColumn("centre_id", F.explode_outer("centres")).selectExpr(
        *ORDER,
        "centre_id",
        "demand",
        "opening_stock",
        "ordered_boxes",
        "coalesce(try_element_at(sent, centre_id), 0) AS box_count",
    )


def compute_daily_coverage(replenishment: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`replenish` by date, with planned units and the shortfall after stock and shipments."""
    shortfall = at_least_zero(F.expr("demand - opening_stock - shipped_units"))
    return replenishment.groupBy("load_plan_date").agg(
        F.sum("demand").alias("planned_units"),
        F.sum(shortfall).alias("uncovered_units"),
        F.count_if(shortfall > 0).alias("series_short"),
        F.sum("ordered_boxes").alias("ordered_boxes"),
        F.sum("shipped_boxes").alias("shipped_boxes"),
    )


def purchase_plan(
    orders: DataFrame, routes: DataFrame, centre_stock: DataFrame, week: Period
) -> DataFrame:
    """Compute the minimum just-in-time purchases each centre needs to fill the ``week``'s orders of its stores.

    ``orders`` are shipment rows with their ``count_of_units``. Each store is assigned to its nearest centre, and
    stores without a route of known distance are grouped under a null centre. Opening stock is the centre's latest
    snapshot on or before the first day; later snapshots are ignored.
    """
    nearest_centres = (
        routes.dropna()
        .groupBy("branch_id")
        .agg(F.expr("min(struct(distance, centre_id)).centre_id AS centre_id"))
    )
    initial_stock = (
        centre_stock.filter(F.col("stock_date") <= week.first_day)
        .dropna()
        .groupBy("centre_id", "product_id")
        .agg(
            F.expr(
                "max_by(on_hand_boxes, struct(stock_date, -bigint(on_hand_boxes))) AS first_stock"
            )
        )
    )
    daily_totals = (
        total(F.when(F.col("load_plan_date") == day, F.col("load_plan_box_count")))
        for day in week.dates()
    )
    weekly_orders = (
        join_skewed_lookup(
            orders.filter(week.holds("load_plan_date")),
            nearest_centres,
            ["branch_id"],
            "left",
        )
        .groupBy("centre_id", "product_id", "count_of_units")
        .agg(F.array(*daily_totals).alias("days"))
    )
    previously_ordered = F.expr(
        "aggregate(slice(days, 1, day), 0L, (boxes, more) -> boxes + more)"
    )
    return (
        weekly_orders.join(initial_stock, ["centre_id", "product_id"], "left")
        .selectExpr("*", "posexplode(days) AS (day, ordered_boxes)")
        .withColumn(
            "opening_boxes", at_least_zero(F.col("first_stock") - previously_ordered)
        )
        .withColumn(
            "purchase_boxes",
            at_least_zero(F.col("ordered_boxes") - F.col("opening_boxes")),
        )
        .select(
            F.date_add(F.lit(week.first_day), "day").alias("load_plan_date"),
            "centre_id",
            "product_id",
            "opening_boxes",
            "ordered_boxes",
            "purchase_boxes",
            F.expr("purchase_boxes * count_of_units AS purchase_units"),
            F.expr("opening_boxes + purchase_boxes - ordered_boxes AS closing_boxes"),
        )
    )
