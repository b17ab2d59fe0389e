"""Queries for store stock levels and stockouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stock, stock_review
from shelfcast.operators.stockout_causes import leading_causes
from shelfcast.plans import positions, reporting
from shelfcast.queries.standard import FIRST_DAY
from shelfcast.sources.database import Database


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count before the delivery for each store and product."""
    return stock.latest_stock(Database(spark, data_dir)["remain"], FIRST_DAY)


def stock_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate opening stock by rolling the latest count forward with subsequent sales."""
    database = Database(spark, data_dir)
    return stock.stock_estimate(database["remain"], database["sale"], FIRST_DAY)


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build three weekly start-of-day snapshots of the latest counts and subsequent sales."""
    database = Database.trial(spark, data_dir)
    for weeks_ago in (2, 1, 0):
        positions.settle_stock(
            database, position_day=FIRST_DAY - timedelta(weeks=weeks_ago)
        )
    return positions.position_table(database).read()


def daily_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gap-filled history of opening stock per store, product and day."""
    database = Database.trial(spark, data_dir)
    history_df = stock.daily_opening_stock(database["remain"], database["sale"])
    return database.save("opening_stock", history_df, "stock_date").read()


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stock counts for each store and product, with the units sold during each gap."""
    database = Database(spark, data_dir)
    return stock_review.snapshot_gaps(database["remain"], database["sale"])


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes not explained by shipments and sales, such as spoilage, theft or failed deliveries."""
    database = Database(spark, data_dir)
    table_names = ("remain", "sale", "stored_load_plan", "product", "box_type")
    return stock_review.stock_reconciliation(*(database[name] for name in table_names))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with zero closing stock for each store and product."""
    return stock_review.stockout_spells(Database(spark, data_dir)["remain"])


def stockout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each stockout day to the stage that failed: delivery, distribution centre, order or forecast."""
    return reporting.stockout_causes(Database(spark, data_dir))


def leading_stockout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stockout causes per store, per product and chain-wide to help prioritise fixes."""
    return leading_causes(stockout_causes(spark, data_dir))


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost sales on stockout days, along with availability, for each store and product."""
    database = Database(spark, data_dir)
    return stock_review.lost_sales(database["remain"], database["sale"])


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock that has stopped selling, with any additional boxes still planned for shipment."""
    database = Database(spark, data_dir)
    return stock_review.dead_stock(
        database["remain"], database["sale"], database["stored_load_plan"], FIRST_DAY
    )


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's food stock by delivery date."""
    database = Database(spark, data_dir)
    return stock_review.stock_age(
        *(
            database[name]
            for name in ("remain", "stored_load_plan", "product", "box_type")
        )
    )


def stock_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample of each store's products for a manual count."""
    return stock_review.stock_audit_sample(Database(spark, data_dir)["remain"])
