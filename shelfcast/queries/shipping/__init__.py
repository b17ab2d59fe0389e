"""Queries that convert sales plans into shipments of whole boxes."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import forecast, loads, packaging
from shelfcast.operators.stock import stock_estimate
from shelfcast.plans import call_queue, forecasting, shipping, sql_access
from shelfcast.queries.standard import (
    BACKTEST,
    FIRST_DAY,
    HISTORY,
    HORIZON,
    RERUN_BRANCH_ID,
    RERUN_PRODUCT_ID,
    WEEK,
)
from shelfcast.sources.database import Database


def _opening_stock(database: Database) -> DataFrame:
    return stock_estimate(database["remain"], database["sale"], FIRST_DAY)


def horizon_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum planned units over the delivery horizon and count the days that have a plan."""
    return loads.horizon_demand(Database(spark, data_dir)["stored_sales_plan"], HORIZON)


def net_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's net requirement in units: planned sales minus estimated stock."""
    database = Database(spark, data_dir)
    return loads.net_requirement(
        database["stored_sales_plan"], database["remain"], database["sale"], HORIZON
    )


def round_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shippable need with its box size and the number of whole boxes that cover it."""
    database = Database(spark, data_dir)
    return packaging.round_to_boxes(
        net_requirement(spark, data_dir), database["product"], database["box_type"]
    )


def round_to_boxes_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each planned day's need to whole boxes with the SQL function ``how_many_boxes``."""
    return sql_access.round_planned_days(Database.trial(spark, data_dir))


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box counts per store and product directly from the sales history, as a single lazy query."""
    database = Database(spark, data_dir)
    sale_df = database["sale"]
    plan_df = forecast.sales_plan(sale_df, FIRST_DAY, HISTORY.first_day)
    return loads.load_plan(
        plan_df,
        database["remain"],
        sale_df,
        database["product"],
        database["box_type"],
        HORIZON,
    )


def daily_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily shipment job and return the stored shipments for that day."""
    database = Database.trial(spark, data_dir)
    shipping.plan_shipment(database, first_day=FIRST_DAY, day_count=HORIZON.day_count)
    return database.table("stored_load_plan").read([FIRST_DAY]).drop("call_id")


def load_plan_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly forecast job and the downstream shipment job, and return all stored shipments."""
    database = Database.trial(spark, data_dir)
    forecasting.forecast_week(
        database, first_plan_day=FIRST_DAY, first_analyze_day=HISTORY.first_day
    )
    shipping.plan_shipment(database, first_day=FIRST_DAY, day_count=HORIZON.day_count)
    return database["stored_load_plan"]


def load_plan_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the daily shipment job for one product, then for one store, and return all stored shipments."""
    database = Database.trial(spark, data_dir)
    shipping.plan_shipment(
        database,
        first_day=FIRST_DAY,
        day_count=HORIZON.day_count,
        product_id=RERUN_PRODUCT_ID,
    )
    shipping.plan_shipment(
        database,
        first_day=FIRST_DAY,
        day_count=HORIZON.day_count,
        branch_id=RERUN_BRANCH_ID,
    )
    return database["stored_load_plan"]


def replenishment_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in two persisted stages: forecast the week, then plan the shipment from the forecast."""
    return shipping.run_cycle(
        Database.trial(spark, data_dir),
        first_day=FIRST_DAY,
        day_count=HORIZON.day_count,
        first_analyze_day=HISTORY.first_day,
    )


def load_call_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued shipment requests and return the stored shipments. Later requests take precedence."""
    return call_queue.run_load_calls(Database.trial(spark, data_dir)).read()


def shipment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored shipment from boxes back to units."""
    database = Database(spark, data_dir)
    return packaging.shipment_units(
        database["stored_load_plan"], database["product"], database["box_type"]
    )


def load_plan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boxes needed if demand matches the minimum, mean or maximum historical sales for each weekday."""
    database = Database(spark, data_dir)
    stock_df = _opening_stock(database)
    return loads.load_plan_scenarios(
        database["sale"],
        stock_df,
        database["product"],
        database["box_type"],
        HORIZON,
        HISTORY.first_day,
    )


def rolling_load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a week of daily shipments, carrying each day's surplus forward against the next day's need."""
    database = Database.trial(spark, data_dir)
    schedule_df = loads.rolling_load_schedule(
        database["stored_sales_plan"],
        _opening_stock(database),
        database["product"],
        database["box_type"],
        WEEK,
    )
    return database.save("load_schedule", schedule_df, "load_plan_date").read()


def stock_run_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the date on which each product runs out this week, given the stored forecast and shipments."""
    database = Database(spark, data_dir)
    return loads.stock_run_out(
        database["stored_sales_plan"],
        database["stored_load_plan"],
        _opening_stock(database),
        database["product"],
        database["box_type"],
        WEEK,
    )


def ordering_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lost sales against stock on hand over three weeks of sales, with and without a safety margin."""
    database = Database(spark, data_dir)
    return loads.ordering_rule_backtest(
        database["stored_sales_plan"],
        database["sale"],
        database["product"],
        database["box_type"],
        BACKTEST,
    )
