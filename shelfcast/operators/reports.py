"""Reports that compare sales, forecasts, stock and shipments for planners."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, Day, Scope, parse_date, validate_integer
from shelfcast.operators.packaging import (
    IS_SHIPPABLE,
    shipment_units,
    filter_shippable,
    with_box_size,
)
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    daily_metrics_by_date,
    filter_nonempty_shipments,
    union_by_name,
)
from shelfcast.operators.skew import broadcast_if_small
from shelfcast.sources.schemas import COUNT_COLUMN, DATE_COLUMN


def with_names(
    df: DataFrame, branch: DataFrame, product: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``branch_name`` and ``product_name``."""
    return df.join(
        branch.selectExpr("branch_id", "name AS branch_name"), "branch_id", how
    ).join(product.selectExpr("product_id", "name AS product_name"), "product_id", how)


def _deduplicate_by_name(
    df: DataFrame, branch: DataFrame, product: DataFrame, product_id: int
) -> DataFrame:
    """Return one product's rows with store and product names, deduplicated across stores that share a name."""
    product_scope = Scope(product_id=validate_integer(product_id, "product_id"))
    # Safe to broadcast: product_id is the product table's primary key, so there is at most one row.
    product_lookup = F.broadcast(
        product_scope.narrow(product).selectExpr("product_id", "name AS product")
    )
    return (
        product_scope.narrow(df)
        .join(branch.selectExpr("branch_id", "name AS branch"), "branch_id")
        .drop("branch_id")
        .distinct()
        .join(product_lookup, "product_id")
    )


def sales_vs_plan_report(
    sale: DataFrame,
    sales_plan: DataFrame,
    product: DataFrame,
    branch: DataFrame,
    product_id: int,
) -> DataFrame:
    """Return the union of one product's actual and forecast sales, sorted by store, weekday and date."""
    forecast = sales_plan.withColumnsRenamed(
        {"sale_plan_date": "sale_date", "sale_plan_count": "sale_count"}
    )
    columns = ["dw", "sale_date", *SERIES_KEY, "sale_count"]
    combined = union_by_name(
        [
            sale.selectExpr("'actual_sale' AS comment", *columns),
            forecast.selectExpr("'predicted_sale' AS comment", *columns),
        ]
    )
    return (
        _deduplicate_by_name(combined, branch, product, product_id)
        .select("comment", "dw", "sale_date", "branch", "product", "sale_count")
        .orderBy("branch", "dw", "sale_date", "comment", "sale_count")
    )


def stock_plan_load_report(
    remain: DataFrame,
    sales_plan: DataFrame,
    load_plan: DataFrame,
    product: DataFrame,
    branch: DataFrame,
    box_type: DataFrame,
    product_id: int,
    date_from: Day,
    date_to: Day,
) -> DataFrame:
    """Return one product's stock, shipments and forecast by store, all in units.

    The date range filters only the forecast; stock and shipments are listed for every date.
    """
    date_from = parse_date(date_from, "date_from")
    date_to = parse_date(date_to, "date_to")
    if date_to < date_from:
        raise BadArgument(f"date_to {date_to} is before date_from {date_from}")
    combined = union_by_name(
        [
            remain.selectExpr(
                "'on_hand_stock' AS comment",
                *SERIES_KEY,
                "remain_date AS date",
                "remain_count AS count",
            ),
            sales_plan.filter(
                F.col("sale_plan_date").between(date_from, date_to)
            ).selectExpr(
                "'predicted_sale' AS comment",
                *SERIES_KEY,
                "sale_plan_date AS date",
                "sale_plan_count AS count",
            ),
            shipment_units(load_plan, product, box_type).selectExpr(
                "'planned_shipment' AS comment",
                *SERIES_KEY,
                "load_plan_date AS date",
                "unit_count AS count",
                "load_plan_box_count AS box_count",
            ),
        ]
    )
    return (
        _deduplicate_by_name(combined, branch, product, product_id)
        .select("comment", "branch", "product", "date", "count", "box_count")
        .orderBy("branch", "comment", "date", "count")
    )


def planning_sheet(
    sale: DataFrame,
    remain: DataFrame,
    sales_plan: DataFrame,
    load_plan: DataFrame,
    product: DataFrame,
    branch: DataFrame,
    box_type: DataFrame,
) -> DataFrame:
    """Combine sales, plan, stock and shipments into one row per series and day, keeping rows with unknown IDs.

    The output is partitioned by date. Names make up most of a row's size, so they are joined after that shuffle.
    """
    daily_metrics = daily_metrics_by_date(
        sale=sale, remain=remain, sales_plan=sales_plan, load_plan=load_plan
    )
    product, branch, box_type = (
        broadcast_if_small(df, df.count()) for df in (product, branch, box_type)
    )
    return with_names(
        with_box_size(daily_metrics, product, box_type), branch, product, "left"
    ).selectExpr(
        "day AS sheet_date",
        *SERIES_KEY,
        "branch_name",
        "product_name",
        "sold AS sale_count",
        "planned AS sale_plan_count",
        "counted AS remain_count",
        "boxes AS box_count",
        f"if({IS_SHIPPABLE}, boxes * count_of_units, NULL) AS shipped_units",
    )


def delivery_notes(
    load_plan: DataFrame, product: DataFrame, branch: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Build the numbered lines of each store's delivery note, keeping each note sorted within one partition."""
    daily_shipments = aggregate_daily_metrics(
        load_plan=filter_nonempty_shipments(load_plan)
    ).withColumnsRenamed({"day": "load_plan_date", "boxes": "box_count"})
    note_window = Window.partitionBy("load_plan_date", "branch_id")
    return (
        with_names(
            filter_shippable(daily_shipments, product, box_type), branch, product
        )
        # Partition by range rather than by hash so that each task holds few dates and writes few files.
        .repartitionByRange("load_plan_date", "branch_id")
        .select(
            "load_plan_date",
            "branch_id",
            F.coalesce("branch_name", F.lit("")).alias("branch_name"),
            F.row_number().over(note_window.orderBy("product_id")).alias("line_no"),
            "product_id",
            F.coalesce("product_name", F.lit("")).alias("product_name"),
            "box_count",
            (F.col("box_count") * F.col("count_of_units")).alias("unit_count"),
            F.sum("box_count").over(note_window).alias("note_boxes"),
        )
        .sortWithinPartitions("load_plan_date", "branch_id", "line_no")
    )


def union_daily_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union daily tables, keyed by table name, into a common schema without changing their values."""
    return union_by_name(
        df.select(
            F.lit(table_name).alias("table_name"),
            F.col(DATE_COLUMN[table_name]).alias("row_date"),
            F.col("dw") if "dw" in df.columns else F.lit(None).cast("int").alias("dw"),
            *SERIES_KEY,
            F.col(COUNT_COLUMN[table_name]).alias("count"),
        )
        for table_name, df in tables.items()
    )
