"""Reports for planners, built from the current state of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.arguments import ALL_STORES_SCOPE, Day, Scope
from shelfcast.operators.centres import filter_valid_routes
from shelfcast.operators.reports import (
    planning_sheet,
    sales_vs_plan_report,
    stock_plan_load_report,
)
from shelfcast.operators.sales_stats import weekday_sales_stats
from shelfcast.operators.stockout_causes import (
    leading_causes,
    find_stockout_days,
    with_stockout_causes,
)
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table


def sales_report(database: Database, *, product_id: int) -> DataFrame:
    """List one product's actual and forecast sales by store and weekday."""
    table_names = ("sale", "stored_sales_plan", "product", "branch")
    return sales_vs_plan_report(*(database[name] for name in table_names), product_id)


def stock_report(
    database: Database, *, product_id: int, date_from: Day, date_to: Day
) -> DataFrame:
    """List one product's stock and shipments by store, with its forecast for the given dates."""
    table_names = (
        "remain",
        "stored_sales_plan",
        "stored_load_plan",
        "product",
        "branch",
        "box_type",
    )
    return stock_plan_load_report(
        *(database[name] for name in table_names), product_id, date_from, date_to
    )


def weekday_report(
    database: Database,
    *,
    product_id: int | None = None,
    branch_id: int | None = None,
    dw: int | None = None,
) -> DataFrame:
    """List non-zero sales with the mean, minimum and maximum for their series and weekday."""
    return weekday_sales_stats(database["sale"], Scope(branch_id, product_id), dw)


def publish_planning_sheet(database: Database) -> Table:
    """Write the combined sales, plan, stock and shipment data to ``planning_sheet``."""
    table_names = (
        "sale",
        "remain",
        "stored_sales_plan",
        "stored_load_plan",
        "product",
        "branch",
        "box_type",
    )
    sheet_df = planning_sheet(*(database[name] for name in table_names))
    return database.save("planning_sheet", sheet_df, "sheet_date", arranged=True)


def stockout_causes(database: Database, scope: Scope = ALL_STORES_SCOPE) -> DataFrame:
    """Return each stockout day in ``scope`` with its root cause in the supply chain."""
    daily_dfs = (
        scope.narrow(database[name])
        for name in ("remain", "sale", "stored_sales_plan", "stored_load_plan")
    )
    stockout_days_df = materialize(
        find_stockout_days(*daily_dfs, database["product"], database["box_type"])
    )
    centre_stock_df = Scope(product_id=scope.product_id).narrow(
        database["centre_stock"]
    )
    return with_stockout_causes(
        stockout_days_df,
        filter_valid_routes(database["centre_route"], database["centre"]),
        centre_stock_df,
    )


def trace_stockouts(
    database: Database, *, product_id: int | None = None, branch_id: int | None = None
) -> Table:
    """Write the root cause of each stockout day to ``results/stockout_causes``.

    Also writes ``results/leading_causes``, which ranks the causes per store, per product and chain-wide.
    """
    causes_df = stockout_causes(database, Scope(branch_id, product_id))
    table = database.save("results/stockout_causes", causes_df, "out_date")
    database.save("results/leading_causes", leading_causes(table.read()))
    return table
