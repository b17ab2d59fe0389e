"""Inventory checks: missing counts, shrinkage, stockouts, dead stock and stock ageing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import Day, parse_date, validate_integer
from shelfcast.functions.arithmetic import (
    at_least_zero,
    div,
    or_zero,
    total,
    truncated_mean,
)
from shelfcast.functions.dates import weekday
from shelfcast.operators.packaging import filter_shippable
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    series_day_window,
    filter_nonempty_shipments,
    daily_metrics_by_series,
)
from shelfcast.operators.skew import disable_broadcast
from shelfcast.operators.stock import last_report_day, latest_stock


def snapshot_gaps(remain: DataFrame, sale: DataFrame) -> DataFrame:
    """Return each date range without a stock count after a series' first count, with the units sold during it."""
    last_day = last_report_day(remain)
    daily_metrics = daily_metrics_by_series(
        remain=remain,
        sale=sale.filter("sale_count <> 0").filter(F.col("sale_date") <= last_day),
    )
    day_window = series_day_window()
    snapshots = daily_metrics.withColumns(
        {
            "sold_so_far": or_zero(F.sum("sold").over(day_window)),
            "sold_in_all": or_zero(F.sum("sold").over(Window.partitionBy(*SERIES_KEY))),
        }
    ).filter("counted IS NOT NULL")
    return (
        snapshots.withColumns(
            {
                "next_report": F.lead("day").over(day_window),
                "sold_before_next": F.lead(F.col("sold_so_far") - or_zero("sold")).over(
                    day_window
                ),
            }
        )
        .withColumn("gap_end", F.coalesce(F.date_sub("next_report", 1), last_day))
        .filter("gap_end > day")
        .selectExpr(
            *SERIES_KEY,
            "date_add(day, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, day) AS gap_days",
            "next_report IS NULL AS is_open",
            "coalesce(sold_before_next, sold_in_all) - sold_so_far AS sold_units",
        )
    )


def stock_reconciliation(
    remain: DataFrame,
    sale: DataFrame,
    load_plan: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
) -> DataFrame:
    """Return changes between consecutive counts that shipments and sales don't explain. Negative values are shrinkage."""
    daily_metrics = aggregate_daily_metrics(
        remain=remain,
        sale=sale.filter("sale_count <> 0"),
        load_plan=filter_nonempty_shipments(load_plan),
    )
    day_window = series_day_window()
    intervals = (
        daily_metrics.withColumns(
            {name: or_zero(F.sum(name).over(day_window)) for name in ("sold", "boxes")}
        )
        .filter("counted IS NOT NULL")
        .select(
            *SERIES_KEY,
            F.lag("day").over(day_window).alias("from_date"),
            F.col("day").alias("to_date"),
            F.lag("counted").over(day_window).alias("opening"),
            F.col("counted").alias("closing"),
            (F.col("boxes") - F.lag("boxes").over(day_window)).alias("boxes"),
            (F.col("sold") - F.lag("sold").over(day_window)).alias("sold_units"),
        )
    )
    return (
        filter_shippable(intervals, product, box_type)
        .withColumn("shipped_units", F.col("boxes") * F.col("count_of_units"))
        .select(
            *SERIES_KEY,
            "from_date",
            "to_date",
            "opening",
            "closing",
            "shipped_units",
            "sold_units",
        )
        .withColumn(
            "unexplained", F.expr("closing - (opening + shipped_units - sold_units)")
        )
        .filter("unexplained <> 0")
    )


def stockout_spells(remain: DataFrame) -> DataFrame:
    """Return each run of consecutive days that ended out of stock, with the next date on which the count was positive."""
    desc_day_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("day"))
    return (
        aggregate_daily_metrics(remain=remain)
        .withColumn(
            "back_date",
            F.min(F.when(F.col("counted") > 0, F.col("day"))).over(desc_day_window),
        )
        .filter("counted <= 0")
        # Gaps and islands: date plus descending row number is constant only across consecutive dates.
        .withColumn("spell", F.date_add("day", F.row_number().over(desc_day_window)))
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("day").alias("spell_start"),
            F.max("day").alias("spell_end"),
            F.count("*").cast("int").alias("spell_days"),
            F.min("back_date").alias("back_date"),
        )
        .drop("spell")
    )


def lost_sales(remain: DataFrame, sale: DataFrame) -> DataFrame:
    """Return each series' availability and its sales shortfall on stockout days against the in-stock mean for that weekday."""
    weekday_window = Window.partitionBy(*SERIES_KEY, "dw")
    expected_sales = truncated_mean(
        F.sum("sold_in_stock").over(weekday_window),
        F.count("sold_in_stock").over(weekday_window),
    )
    return (
        daily_metrics_by_series(remain=remain, sale=sale.filter("sale_count <> 0"))
        .filter("counted IS NOT NULL")
        .select(
            *SERIES_KEY,
            weekday("day").alias("dw"),
            F.expr("counted <= 0 AS is_out"),
            or_zero("sold").alias("sold"),
        )
        .withColumn("sold_in_stock", F.when(~F.col("is_out"), F.col("sold")))
        .withColumn(
            "loss",
            F.when(F.col("is_out"), at_least_zero(expected_sales - F.col("sold"))),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("counted_days"),
            F.count_if("is_out").cast("int").alias("out_days"),
            total("loss").alias("lost_units"),
            (F.count("sold_in_stock") / F.count("*")).alias("availability"),
        )
    )


def dead_stock(
    remain: DataFrame,
    sale: DataFrame,
    load_plan: DataFrame,
    first_day: Day,
    max_idle_days: int = 14,
) -> DataFrame:
    """Return stock that has not sold for more than ``max_idle_days``, with the boxes still planned for delivery."""
    first_day = parse_date(first_day, "first_day")
    last_sales = (
        sale.filter((F.col("sale_date") < first_day) & (F.col("sale_count") > 0))
        .groupBy(*SERIES_KEY)
        .agg(F.max("sale_date").alias("last_sale_date"))
    )
    planned_boxes = (
        filter_nonempty_shipments(load_plan)
        .filter(F.col("load_plan_date") >= first_day)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("load_plan_box_count").alias("planned_boxes"))
    )
    return (
        latest_stock(remain, first_day)
        .filter("remain_count > 0")
        .join(last_sales, SERIES_KEY, "left")
        .withColumn("idle_days", F.datediff(F.lit(first_day), "last_sale_date"))
        .filter(F.col("idle_days").isNull() | (F.col("idle_days") > max_idle_days))
        .join(planned_boxes, SERIES_KEY, "left")
        .fillna(0, "planned_boxes")
    )


def stock_age(
    remain: DataFrame, load_plan: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Split each series' latest stock by delivery date, assuming first in, first out (FIFO).

    Stock that no delivery accounts for gets a row with a null date.
    """
    stock = filter_shippable(
        latest_stock(remain).filter("remain_count > 0"), product, box_type
    )
    deliveries = aggregate_daily_metrics(load_plan=filter_nonempty_shipments(load_plan))
    desc_day_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("day"))
    lots_expr = """
        inline(array(
            struct(day AS load_plan_date, units + least(unassigned, 0) AS units_on_hand),
            struct(NULL AS load_plan_date, if(is_oldest, unassigned, 0) AS units_on_hand)))
    """
    return (
        stock.join(disable_broadcast(deliveries), SERIES_KEY, "left")
        .withColumn(
            "units", F.expr("if(day <= remain_date, boxes * count_of_units, 0)")
        )
        .withColumns(
            {
                "unassigned": F.col("remain_count")
                - F.sum("units").over(desc_day_window),
                "is_oldest": F.lead("day").over(desc_day_window).isNull(),
            }
        )
        .selectExpr(*SERIES_KEY, "remain_date", lots_expr)
        .filter("units_on_hand > 0")
        .selectExpr(
            *SERIES_KEY,
            "load_plan_date",
            "datediff(remain_date, load_plan_date) AS age_days",
            "units_on_hand",
        )
    )


def stock_audit_sample(remain: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Randomly sample one in ``one_in`` of each store's counted products for a manual recount.

    The sample depends only on ``seed`` and the ids, so it is reproducible. ``weight`` is the number
    of products that each sampled product represents.
    """
    validate_integer(one_in, "one_in", at_least=1)
    store_window = Window.partitionBy("branch_id")
    return (
        latest_stock(remain)
        .withColumn(
            "lot",
            F.row_number().over(
                store_window.orderBy(F.xxhash64(F.lit(seed), *SERIES_KEY), "product_id")
            ),
        )
        .withColumn("products", F.count("*").over(store_window))
        .withColumn("draws", div(F.col("products") + (one_in - 1), F.lit(one_in)))
        .filter("lot <= draws")
        .select(
            "branch_id",
            F.row_number().over(store_window.orderBy("product_id")).alias("draw_no"),
            "product_id",
            "remain_count",
            (F.col("products") / F.col("draws")).alias("weight"),
        )
    )
