"""Queries that load the planning tables and ingest store feeds into them."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import packaging, reports
from shelfcast.plans import intake, loading
from shelfcast.sources.database import Database


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven planning tables, quarantine invalid rows and return row counts by validation result."""
    return loading.load_database(Database.trial(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the stored sales plan and the stored shipment plan."""
    database = Database(spark, data_dir)
    return reports.union_daily_tables(
        {name: database[name] for name in ("stored_sales_plan", "stored_load_plan")}
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight arbitrary rows from each of the sales and stock tables."""
    database = Database(spark, data_dir)
    preview_df = reports.union_daily_tables(
        {name: database[name].limit(8) for name in ("sale", "remain")}
    )
    return preview_df.withColumnRenamed("count", "unit_count")


def product_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its box type and units per box."""
    database = Database(spark, data_dir)
    return packaging.product_packaging(database["product"], database["box_type"])


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till lines into units sold per store, product and day."""
    return intake.store_daily_sales(Database.trial(spark, data_dir)).read()


def sale_booking_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all till lines into the sales table and return it, with each row marked kept, updated or inserted."""
    return (
        intake.book_till_lines(Database.trial(spark, data_dir))
        .read()
        .fillna("kept", "outcome")
    )


def remain_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert store messages into the stock table and return it, keeping the latest count for each day."""
    return (
        intake.merge_stock_counts(Database.trial(spark, data_dir))
        .read()
        .drop("received_at")
    )
