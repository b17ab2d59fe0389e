"""Warehouse and distribution centre queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import warehouse
from shelfcast.plans import centres
from shelfcast.queries.shipping import net_requirement
from shelfcast.queries.standard import FIRST_DAY
from shelfcast.sources.database import Database


def picking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boxes to pick each day by product, by box type and in total."""
    database = Database(spark, data_dir)
    return warehouse.picking_totals(
        database["stored_load_plan"], database["product"], database["box_type"]
    )


def box_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's box count and rounding surplus across all available box sizes."""
    database = Database(spark, data_dir)
    return warehouse.box_size_comparison(
        database["stored_sales_plan"], database["product"], database["box_type"]
    )


def short_supply_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate whole boxes fairly among stores when supply covers only 80% of the orders."""
    return warehouse.short_supply_allocation(
        Database(spark, data_dir)["stored_load_plan"]
    )


def surplus_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match whole boxes of surplus store stock to the stores with a shortage."""
    database = Database(spark, data_dir)
    return warehouse.surplus_transfers(
        net_requirement(spark, data_dir), database["product"], database["box_type"]
    )


def centre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each day's orders to centres, nearest first, subject to their stock and shipping capacity."""
    return (
        centres.distribute_shipments(Database.trial(spark, data_dir))
        .read()
        .drop("choice")
    )


def centre_replenishment_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a week of daily orders and their fulfilment by the centres, basing each order on actual shipments."""
    database = Database.trial(spark, data_dir)
    centres.replenish_stores(database, first_day=FIRST_DAY)
    return centres.replenishment_table(database).read()


def centre_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily inbound quantities each centre needs to fulfil the week's orders of its nearest stores."""
    return centres.plan_purchases(
        Database.trial(spark, data_dir), first_day=FIRST_DAY
    ).read()
