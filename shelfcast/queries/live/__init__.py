"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.database import Database
from shelfcast.streaming.planning import LiveLoadPlan, NextShipment, RollingForecast
from shelfcast.streaming.sales import DemandWindows, LiveDailySales, PlanOverrunAlerts
from shelfcast.streaming.sessions import TradingSessions
from shelfcast.streaming.shelves import StockoutRecovery, LiveStock


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the till feed into daily sales, also reporting the portion that arrived after the nightly cut-off."""
    return LiveDailySales(Database.trial(spark, data_dir)).catch_up()


def stream_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a rolling seven-day forecast as daily sales arrive."""
    return RollingForecast(Database.trial(spark, data_dir)).catch_up()


def stream_load_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replan each store's next shipment from its latest end-of-day stock count."""
    return LiveLoadPlan(Database.trial(spark, data_dir)).catch_up()


def stream_live_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current stock per store and product as the latest reported count minus subsequent sales."""
    return LiveStock(Database.trial(spark, data_dir)).catch_up()


def stream_plan_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a product's sales in a store exceed 1.5 times the daily plan."""
    return PlanOverrunAlerts(Database.trial(spark, data_dir)).catch_up()


def stream_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-wide sales per product over one-hour windows that slide every 15 minutes."""
    return DemandWindows(Database.trial(spark, data_dir)).catch_up()


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's sales and report the inactivity gaps between sessions."""
    return TradingSessions(Database.trial(spark, data_dir)).catch_up()


def stream_back_on_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each out-of-stock report to the product's next sale in that store, if one occurs within a day."""
    return StockoutRecovery(Database.trial(spark, data_dir)).catch_up()


def stream_feeds_to_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge both feeds into the sales and stock tables, and plan the next day's shipment from them."""
    return NextShipment(Database.trial(spark, data_dir)).catch_up()
