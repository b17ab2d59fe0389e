"""Shipment planning: the whole boxes needed to cover planned sales, net of on-hand stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import ALL_STORES_SCOPE, Day, Period, Scope, validate_integer
from shelfcast.functions.arithmetic import at_least_zero, or_zero, total
from shelfcast.functions.boxes import how_many_boxes
from shelfcast.functions.dates import build_weekday_array
from shelfcast.operators.forecast import forecast_units, history, weekday_aggregates
from shelfcast.operators.packaging import round_to_boxes, filter_shippable
from shelfcast.operators.positions import StockPosition
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    series_day_window,
    filter_nonempty_shipments,
)
from shelfcast.operators.skew import join_skewed_lookup, disable_broadcast
from shelfcast.operators.stock import stock_estimate, with_stock


def horizon_demand(sales_plan: DataFrame, horizon: Period) -> DataFrame:
    """Sum planned units per series over the days one delivery must cover.

    A horizon that extends past the plan would silently under-order, so ``days_covered`` reports how
    many of its days have a planned count.
    """
    planned_day = F.when(F.col("sale_plan_count").isNotNull(), F.col("sale_plan_date"))
    return (
        sales_plan.filter(horizon.holds("sale_plan_date"))
        .groupBy(*SERIES_KEY)
        .agg(
            total("sale_plan_count").alias("demand"),
            F.count_distinct(planned_day).cast("int").alias("days_covered"),
        )
    )


def net_requirement(
    sales_plan: DataFrame,
    remain: DataFrame,
    sale: DataFrame,
    horizon: Period,
    scope: Scope = ALL_STORES_SCOPE,
    checkpoint: StockPosition | None = None,
) -> DataFrame:
    """Compute each planned series' ``need``: demand minus opening stock, negative for a surplus.

    If given, ``checkpoint`` summarizes all stock counts and sales before its date, so those are not read.
    """
    demand = horizon_demand(scope.narrow(sales_plan), horizon)
    remain = scope.narrow(remain)
    sale = scope.narrow(sale)
    if checkpoint is None:
        stock = stock_estimate(remain, sale, horizon.first_day)
    else:
        stock = (
            checkpoint.within(scope)
            .advanced(remain, sale, horizon.first_day)
            .estimate()
        )
    return with_stock(demand, stock).selectExpr(
        *SERIES_KEY, "demand", "stock", "demand - stock AS need", "has_snapshot"
    )


def to_load_plan(boxes: DataFrame, horizon: Period) -> DataFrame:
    """Convert rows with a ``box_count`` to the shipment table schema, dated the horizon's first day."""
    return boxes.select(
        F.lit(horizon.first_day).alias("load_plan_date"),
        *SERIES_KEY,
        F.col("box_count").alias("load_plan_box_count"),
    )


def load_plan(
    sales_plan: DataFrame,
    remain: DataFrame,
    sale: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
    horizon: Period,
    scope: Scope = ALL_STORES_SCOPE,
) -> DataFrame:
    """Compute the boxes to ship for every planned, shippable series; a series that needs none gets 0."""
    requirements = net_requirement(sales_plan, remain, sale, horizon, scope)
    return to_load_plan(round_to_boxes(requirements, product, box_type), horizon)


def compute_planned_day_needs(sales_plan: DataFrame, remain: DataFrame) -> DataFrame:
    """Compute each plan row's ``need``: planned units minus the previous day's stock count; null if either is missing."""
    previous_day_counts = aggregate_daily_metrics(remain=remain).selectExpr(
        "date_add(day, 1) AS sale_plan_date", *SERIES_KEY, "counted"
    )
    return join_skewed_lookup(
        sales_plan,
        disable_broadcast(previous_day_counts),
        ["sale_plan_date", *SERIES_KEY],
        "left",
    ).selectExpr(
        "sale_plan_date", *SERIES_KEY, "bigint(sale_plan_count) - counted AS need"
    )


def _collect_daily_counts(
    df: DataFrame,
    date_column: str,
    count_column: str,
    period: Period,
    output_column: str,
) -> DataFrame:
    """Build an ``output_column`` array of daily totals over ``period`` for each series with rows in that period."""
    daily_sums = (
        f"coalesce(sum(if({date_column} = DATE '{day}', {count_column}, 0)), 0)"
        for day in period.dates()
    )
    return (
        df.filter(period.holds(date_column))
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({', '.join(daily_sums)}) AS {output_column}"))
    )


def rolling_load_schedule(
    sales_plan: DataFrame,
    stock: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
    period: Period,
) -> DataFrame:
    """Schedule a shipment for each day of ``period``, carrying leftover units over to the next day.

    ``stock`` is the estimate for the first day. No loop is needed: the cumulative box count on any
    day is the minimum that covers the cumulative demand.
    """
    daily_plan = _collect_daily_counts(
        sales_plan, "sale_plan_date", "sale_plan_count", period, "planned"
    )
    return (
        filter_shippable(with_stock(daily_plan, stock), product, box_type)
        .select(
            *SERIES_KEY,
            "stock",
            "count_of_units",
            F.posexplode("planned").alias("day", "demand"),
        )
        .withColumn("demand", at_least_zero("demand"))
        .withColumn(
            "uncovered", F.sum("demand").over(series_day_window()) - F.col("stock")
        )
        .withColumns(
            {
                "boxes_so_far": how_many_boxes("uncovered"),
                "boxes_before": how_many_boxes("uncovered - demand"),
            }
        )
        .withColumn("load_plan_date", F.date_add(F.lit(period.first_day), "day"))
        .selectExpr(
            "load_plan_date",
            *SERIES_KEY,
            "boxes_before * count_of_units - uncovered + demand AS opening_stock",
            "demand",
            "boxes_so_far - boxes_before AS box_count",
            "boxes_so_far * count_of_units - uncovered AS closing_stock",
        )
    )


def stock_run_out(
    sales_plan: DataFrame,
    load_plan: DataFrame,
    stock: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
    period: Period,
) -> DataFrame:
    """Project ``stock`` through ``period`` using the sales and load plans, and find the first stockout date."""
    daily_plan = _collect_daily_counts(
        sales_plan, "sale_plan_date", "sale_plan_count", period, "planned"
    )
    daily_shipments = _collect_daily_counts(
        filter_nonempty_shipments(load_plan),
        "load_plan_date",
        "load_plan_box_count",
        period,
        "boxes",
    )
    net_change = or_zero(F.get("boxes", "day")) * F.col("count_of_units") - F.col(
        "demand"
    )
    first_stockout_day = F.min(F.when(F.col("balance") < 0, F.col("day")))
    return (
        filter_shippable(
            with_stock(daily_plan, stock).join(daily_shipments, SERIES_KEY, "left"),
            product,
            box_type,
        )
        .select(
            *SERIES_KEY,
            "stock",
            "count_of_units",
            "boxes",
            F.posexplode("planned").alias("day", "demand"),
        )
        .withColumn(
            "balance", F.col("stock") + F.sum(net_change).over(series_day_window())
        )
        .groupBy(*SERIES_KEY, "stock")
        .agg(
            F.date_add(F.lit(period.first_day), first_stockout_day).alias(
                "run_out_date"
            ),
            F.min("balance").alias("lowest_balance"),
            F.max_by("balance", "day").alias("closing_balance"),
        )
    )


def load_plan_scenarios(
    sale: DataFrame,
    stock: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
    horizon: Period,
    first_analyze_day: Day | None = None,
) -> DataFrame:
    """Compute the boxes needed if each horizon day matches its weekday's minimum, mean or maximum non-zero sales."""
    weekday_stats = (
        history(sale, horizon.first_day, first_analyze_day)
        .groupBy(*SERIES_KEY)
        .agg(
            *weekday_aggregates(),
            build_weekday_array(
                "min(if(dw = {dw} AND sale_count <> 0, bigint(sale_count), NULL))"
            ).alias("lowest"),
            build_weekday_array(
                "max(if(dw = {dw} AND sale_count <> 0, bigint(sale_count), NULL))"
            ).alias("highest"),
        )
    )
    weekdays = F.lit([day.isoweekday() for day in horizon.dates()])
    zero = F.lit(0).cast("bigint")
    demand_scenarios = weekday_stats.select(
        *SERIES_KEY,
        F.aggregate(
            weekdays, zero, lambda acc, dw: acc + or_zero(F.element_at("lowest", dw))
        ).alias("low"),
        F.aggregate(weekdays, zero, lambda acc, dw: acc + forecast_units(dw)).alias(
            "usual"
        ),
        F.aggregate(
            weekdays, zero, lambda acc, dw: acc + or_zero(F.element_at("highest", dw))
        ).alias("high"),
    )
    return filter_shippable(
        with_stock(demand_scenarios, stock), product, box_type
    ).select(
        *SERIES_KEY,
        "stock",
        how_many_boxes("low - stock").alias("min_boxes"),
        how_many_boxes("usual - stock").alias("avg_boxes"),
        how_many_boxes("high - stock").alias("max_boxes"),
    )


def _accumulate_day_totals(tally: Column, next_balance: Column) -> Column:
    """Add the closing balance (``left``) in ``tally`` to its running totals, then replace it with ``next_balance``."""
    return F.struct(
        (tally["missed_units"] + at_least_zero(-tally["left"])).alias("missed_units"),
        (tally["short_days"] + (tally["left"] < 0).cast("int")).alias("short_days"),
        (tally["held_units"] + at_least_zero(tally["left"])).alias("held_units"),
        next_balance.alias("left"),
    )


def _simulate_day(tally: Column, day: Column) -> Column:
    """Replenish to the day's ``target`` in whole boxes, then subtract sales; a negative ``left`` means lost sales."""
    excess = at_least_zero(tally["left"]) - day["target"]
    opening_stock = day["target"] + F.when(
        excess < 0, F.pmod(excess, "count_of_units")
    ).otherwise(excess)
    return _accumulate_day_totals(tally, opening_stock - day["sold"])


def ordering_rule_backtest(
    sales_plan: DataFrame,
    sale: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
    period: Period,
    margins: Sequence[int] = (0, 25, 50),
) -> DataFrame:
    """Backtest daily ordering against recorded sales for each safety margin, given as a percentage of the plan.

    Stock starts at zero, and unmet demand is lost rather than backordered.
    """
    margins = [validate_integer(margin, "margin", at_least=0) for margin in margins]
    daily_plan = _collect_daily_counts(
        sales_plan, "sale_plan_date", "sale_plan_count", period, "planned"
    )
    daily_sales = _collect_daily_counts(sale, "sale_date", "sale_count", period, "sold")
    scenarios = (
        filter_shippable(
            daily_plan.join(daily_sales, SERIES_KEY, "left"), product, box_type
        )
        .withColumn(
            "sold",
            F.expr("transform(planned, (units, day) -> greatest(get(sold, day), 0))"),
        )
        .withColumn(
            "wanted", F.expr("aggregate(sold, 0L, (units, more) -> units + more)")
        )
        .withColumn("margin_percent", F.explode(F.lit(margins)))
        .withColumn(
            "target",
            F.expr(
                "transform(planned, p -> (greatest(p, 0) * (100 + margin_percent) + 99) div 100)"
            ),
        )
    )
    initial_state = F.expr(
        "struct(0L AS missed_units, 0 AS short_days, 0L AS held_units, 0L AS left)"
    )
    final_state = F.aggregate(
        F.arrays_zip("target", "sold"),
        initial_state,
        _simulate_day,
        lambda tally: _accumulate_day_totals(tally, tally["left"]),
    )
    return scenarios.select("*", F.inline(F.array(final_state))).selectExpr(
        *SERIES_KEY,
        "margin_percent",
        # Units received equal units sold plus closing stock.
        "(wanted - missed_units + greatest(left, 0)) div count_of_units AS box_count",
        "missed_units",
        "short_days",
        "held_units",
        "greatest(left, 0) AS closing_stock",
    )
