"""Statistical and machine learning models that go beyond the weekday-mean forecast."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.learning import demand, histories, listings, stockout, substitution
from shelfcast.operators import series_models
from shelfcast.queries.standard import FIRST_DAY, HISTORY
from shelfcast.sources.database import Database


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the plan week using exponential smoothing with weekday seasonality."""
    return series_models.seasonal_smoothing_forecast(
        Database(spark, data_dir)["sale"], FIRST_DAY
    )


def slow_mover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a daily demand rate for slow-moving products from smoothed sale sizes and intervals."""
    return series_models.slow_mover_forecast(
        Database(spark, data_dir)["sale"], FIRST_DAY
    )


def learned_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the last five weeks of sales for each store and product."""
    return series_models.fit_series_trend(Database(spark, data_dir)["sale"], HISTORY)


def learned_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of the largest level shift in sales for each store and product."""
    return series_models.detect_level_shift(Database(spark, data_dir)["sale"])


def learned_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the plan week with a global demand model trained across all stores and products."""
    return demand.learn_sales_forecast(
        Database.trial(spark, data_dir), first_plan_day=FIRST_DAY
    )


def learned_demand_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 90th percentile of daily sales, as a basis for safety stock."""
    return demand.learn_demand_ceiling(
        Database.trial(spark, data_dir), first_plan_day=FIRST_DAY
    )


def learned_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each day of the week, the probability that a product in stock at opening sells out by closing."""
    return stockout.learn_stockout_risk(
        Database.trial(spark, data_dir), first_day=FIRST_DAY
    )


def learned_new_listing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for each newly listed product in a store that has never carried it."""
    return listings.learn_new_listing_demand(
        Database.trial(spark, data_dir), first_day=FIRST_DAY
    )


def learned_substitution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the shelf study and the sales history for stockouts, each using its own rates per product family."""
    return histories.clean_histories(Database.trial(spark, data_dir)).read()


def product_substitution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign substituted demand in the sales history to the original products, using per-product rates."""
    return substitution.learn_substitution(Database.trial(spark, data_dir)).read()


def shelf_study_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign substituted demand in the shelf study's daily sales to the original products."""
    return substitution.learn_from_shelf_study(Database.trial(spark, data_dir)).read()
