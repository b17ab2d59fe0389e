"""Queries for sales statistics, seasonality and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baskets, sales_stats
from shelfcast.plans.sql_access import register_sales_summary
from shelfcast.sources.database import Database


def weekday_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-zero sale with the mean, minimum and maximum for its store, product and weekday."""
    return sales_stats.weekday_sales_stats(Database(spark, data_dir)["sale"])


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of day count, total, mean, minimum and maximum per store, product and weekday."""
    register_sales_summary(Database(spark, data_dir))
    return spark.table("sales_summary")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot typical sales per store and product into seven weekday columns, and identify the peak day."""
    return sales_stats.weekday_profile(Database(spark, data_dir)["sale"])


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by plan week, with week-over-week growth and a four-week moving average."""
    return sales_stats.weekly_sales_trend(Database(spark, data_dir)["sale"])


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per store and plan week, with their rank in the previous week."""
    return sales_stats.top_products_per_branch(Database(spark, data_dir)["sale"])


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales outliers that would distort the forecast."""
    return sales_stats.sales_outliers(Database(spark, data_dir)["sale"])


def special_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily chain-wide sales with its baseline for that weekday."""
    return sales_stats.special_day_index(Database(spark, data_dir)["sale"])


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products by share of volume (ABC) and demand variability (XYZ)."""
    return sales_stats.abc_xyz_classes(Database(spark, data_dir)["sale"])


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily sales (typical and peak) per product and weekday, across all stores."""
    return sales_stats.estimate_demand_quantiles(Database(spark, data_dir)["sale"])


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct store and receipt counts per product from persisted daily sketches."""
    database = Database.trial(spark, data_dir)
    sketch_table = database.save(
        "reach_sketches", baskets.reach_sketches(database["till_line"]), "day"
    )
    return baskets.estimate_product_reach(sketch_table.read())


def companion_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are frequently bought together and should therefore be stocked together."""
    return baskets.companion_products(Database(spark, data_dir)["till_line"])
