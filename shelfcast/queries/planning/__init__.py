"""Queries that generate and evaluate sales plans."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.arguments import Period
from shelfcast.operators import balancing, calls, forecast, plan_review
from shelfcast.plans import call_queue, forecasting
from shelfcast.queries.standard import (
    FIRST_DAY,
    HISTORY,
    NEXT_WEEK,
    RERUN_BRANCH_ID,
    RERUN_PRODUCT_ID,
    WEEK,
)
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import BIGINT, INPUT_SCHEMAS, extend_schema


def sales_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the week for every store and product without persisting the result."""
    return forecast.sales_plan(
        Database(spark, data_dir)["sale"], FIRST_DAY, HISTORY.first_day
    )


def sales_plan_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly forecast job and return the full stored plan, with only the forecast week overwritten."""
    database = Database.trial(spark, data_dir)
    forecasting.forecast_week(
        database, first_plan_day=FIRST_DAY, first_analyze_day=HISTORY.first_day
    )
    return database["stored_sales_plan"]


def weekly_sales_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly forecast job and return the stored plan for that week."""
    return sales_plan_roundtrip(spark, data_dir).filter(WEEK.holds("sale_plan_date"))


def sales_plan_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the forecast on the full history for one product, then for one store, and return the stored plan."""
    database = Database.trial(spark, data_dir)
    forecasting.forecast_week(
        database, first_plan_day=FIRST_DAY, product_id=RERUN_PRODUCT_ID
    )
    forecasting.forecast_week(
        database, first_plan_day=FIRST_DAY, branch_id=RERUN_BRANCH_ID
    )
    return database["stored_sales_plan"]


def sales_plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a point-in-time forecast for every past plan week."""
    return forecasting.backfill_sales_plans(Database.trial(spark, data_dir)).read()


def late_sales_plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week, refresh it with late-arriving till lines, and return the plan days that changed."""
    database = Database.trial(spark, data_dir)
    schema = extend_schema(INPUT_SCHEMAS["stored_sales_plan"], sale_plan_count=BIGINT)
    forecast_kwargs = {
        "first_plan_day": NEXT_WEEK.first_day,
        "first_analyze_day": Period.before(
            NEXT_WEEK.first_day, HISTORY.day_count
        ).first_day,
        "into": database.output("next_sales_plan", schema, "sale_plan_date"),
    }
    forecasting.forecast_week(database, **forecast_kwargs)
    return forecasting.refresh_for_late_lines(database, **forecast_kwargs)


def new_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-week cold-start forecast for products new to a store, based on the stores that already sell them."""
    database = Database(spark, data_dir)
    return forecast.new_series_forecast(
        database["sale"], database["stored_load_plan"], FIRST_DAY
    )


def plan_call_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request and return its normalised arguments, verdict and return code."""
    return call_queue.validate_calls(Database.trial(spark, data_dir))


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each accepted request is still in effect and, if not, which later request supersedes it."""
    return call_queue.preview_calls(Database(spark, data_dir))


def planning_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each forecast request into the seven dates and weekdays it covers."""
    return calls.expand_requested_weeks(
        calls.check_calls(Database(spark, data_dir)["plan_call"])
    )


def forecast_call_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued forecast requests and return the stored plan. Later requests take precedence."""
    return call_queue.run_forecast_calls(Database.trial(spark, data_dir)).read()


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored plan's error and bias at series, store, product and chain level."""
    database = Database(spark, data_dir)
    return plan_review.forecast_accuracy(
        database["sale"], database["stored_sales_plan"]
    )


def history_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's forecast error with lookback windows of two, five and eight weeks."""
    return plan_review.history_window_backtest(Database(spark, data_dir)["sale"])


def plan_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a new forecast run would insert, delete or update in the stored week."""
    stored_plan_df = Database(spark, data_dir)["stored_sales_plan"].filter(
        WEEK.holds("sale_plan_date")
    )
    return plan_review.plan_revision_diff(stored_plan_df, sales_plan(spark, data_dir))


def plan_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that sell in a store but have days missing from this week's plan."""
    database = Database(spark, data_dir)
    return plan_review.plan_coverage_gaps(
        database["sale"], database["stored_sales_plan"], WEEK, HISTORY.first_day
    )


def plan_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively rescale the stored week's plan until its store and product totals both match last week's sales."""
    database = Database(spark, data_dir)
    return balancing.plan_balancing(
        database["stored_sales_plan"], database["sale"], WEEK
    )
