"""The weekly sales forecast.

A day's forecast is the mean, truncated toward zero, of the series' non-zero sales on the same
stored weekday. Zero-sales days are excluded because they often indicate a stockout, not a lack of demand.
This rule is defined only in :func:`weekday_aggregates` and :func:`mean_forecast`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import (
    ALL_STORES_SCOPE,
    BadArgument,
    Day,
    Period,
    Scope,
    parse_date,
    validate_integer,
)
from shelfcast.functions.arithmetic import Operand, to_column, or_zero, truncated_mean
from shelfcast.functions.dates import build_weekday_array, plan_week_start, weekday
from shelfcast.operators.series import SERIES_KEY, filter_nonempty_shipments
from shelfcast.operators.skew import join_skewed_lookup

PLAN_COLUMNS = ["sale_plan_date", "dw", *SERIES_KEY, "sale_plan_count"]


def weekday_aggregates(
    nonzero_count_expr: str = "if(sale_count <> 0, 1, 0)",
) -> list[Column]:
    """Build per-weekday aggregates over sale rows: total ``units`` sold and the non-zero row count (``basis``).

    For pre-aggregated input, set ``nonzero_count_expr`` to the column holding each group's non-zero row count.
    """
    return [
        build_weekday_array("sum(if(dw = {dw}, sale_count, 0))").alias("units"),
        build_weekday_array(f"sum(if(dw = {{dw}}, {nonzero_count_expr}, 0))").alias(
            "basis"
        ),
    ]


def mean_forecast(units: Column, nonzero_count: Column) -> Column:
    """Return the truncated mean of one weekday's non-zero sales, or 0 if there are none."""
    return or_zero(truncated_mean(units, nonzero_count))


def forecast_units(dw: Operand = "dw") -> Column:
    """Return the forecast for weekday ``dw`` from the columns produced by :func:`weekday_aggregates`."""
    return mean_forecast(
        F.element_at("units", to_column(dw)), F.element_at("basis", to_column(dw))
    )


def weekday_mean(dw: Operand) -> Column:
    """Like :func:`forecast_units`, but return null for a weekday with no sales."""
    return F.when(F.element_at("basis", to_column(dw)) > 0, forecast_units(dw))


def planning_week(df: DataFrame, first_plan_day: Operand) -> DataFrame:
    """Explode each row into the seven dates from ``first_plan_day``, adding ``sale_plan_date`` and ``dw``."""
    dates = F.array(*(F.date_add(first_plan_day, offset) for offset in range(7)))
    return df.withColumn("sale_plan_date", F.explode(dates)).withColumn(
        "dw", weekday("sale_plan_date")
    )


def history(
    sale: DataFrame, first_plan_day: Day, first_analyze_day: Day | None = None
) -> DataFrame:
    """Filter sales to the training window: before ``first_plan_day`` and, if given, from ``first_analyze_day``."""
    end = parse_date(first_plan_day, "first_plan_day")
    past_sales = sale.filter(F.col("sale_date") < end)
    if first_analyze_day is None:
        return past_sales
    start = parse_date(first_analyze_day, "first_analyze_day")
    if start >= end:
        raise BadArgument(
            f"first_analyze_day {start} must be before first_plan_day {end}"
        )
    return past_sales.filter(F.col("sale_date") >= start)


def sales_plan(
    sale: DataFrame,
    first_plan_day: Day,
    first_analyze_day: Day | None = None,
    scope: Scope = ALL_STORES_SCOPE,
) -> DataFrame:
    """Forecast seven days for every series in ``scope`` that has at least one row in the history."""
    week = Period.week(first_plan_day)
    past_sales = history(scope.narrow(sale), week.first_day, first_analyze_day)
    weekday_totals = past_sales.groupBy(*SERIES_KEY).agg(*weekday_aggregates())
    planned_units = forecast_units().cast(sale.schema["sale_count"].dataType)
    return (
        planning_week(weekday_totals, F.lit(week.first_day))
        .withColumn("sale_plan_count", planned_units)
        .select(PLAN_COLUMNS)
    )


def past_sales_plans(
    sale: DataFrame, week_starts: Sequence[date], history_weeks: int = 5
) -> DataFrame:
    """Compute point-in-time forecasts for the plan weeks starting on the Thursdays in ``week_starts``.

    Sales are aggregated once per week, and each weekly aggregate is reused for the following ``history_weeks`` weeks.
    """
    validate_integer(history_weeks, "history_weeks", at_least=1)
    weekly_totals = (
        history(
            sale, max(week_starts), min(week_starts) - timedelta(weeks=history_weeks)
        )
        .groupBy(*SERIES_KEY, plan_week_start("sale_date").alias("week_start"))
        .agg(*weekday_aggregates())
    )
    history_totals = (
        weekly_totals.repartition(*SERIES_KEY)
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(1), F.lit(history_weeks)))
        )
        .withColumn(
            "first_plan_day", F.date_add("week_start", F.col("weeks_later") * 7)
        )
        .filter(F.col("first_plan_day").isin(*week_starts))
        .groupBy(*SERIES_KEY, "first_plan_day")
        .agg(
            *(
                build_weekday_array(f"sum(element_at({name}, {{dw}}))").alias(name)
                for name in ("units", "basis")
            )
        )
    )
    return (
        planning_week(history_totals, "first_plan_day")
        .withColumn("sale_plan_count", forecast_units().cast("int"))
        .select(
            "first_plan_day",
            *PLAN_COLUMNS,
            F.element_at("basis", F.col("dw")).alias("basis_rows"),
        )
    )


def new_series_forecast(
    sale: DataFrame, load_plan: DataFrame, first_plan_day: Day, history_days: int = 35
) -> DataFrame:
    """Compute a week's cold-start forecast for products that a store is about to receive but has never sold.

    Uses the median forecast (the lower median for an even count) of the stores that do sell the product.
    """
    week = Period.week(first_plan_day)
    inbound_series = (
        filter_nonempty_shipments(load_plan)
        .filter(week.holds("load_plan_date"))
        .select(SERIES_KEY)
        .distinct()
    )
    new_series = inbound_series.join(
        history(sale, week.first_day).select(SERIES_KEY).distinct(),
        SERIES_KEY,
        "left_anti",
    )

    recent_sales = sale.filter(
        Period.before(week.first_day, history_days).holds("sale_date")
    )
    # Count stores per forecast value so that the median sorts a few distinct values instead of all stores.
    histogram = (
        planning_week(
            recent_sales.groupBy(*SERIES_KEY).agg(*weekday_aggregates()),
            F.lit(week.first_day),
        )
        .groupBy("product_id", "dw", weekday_mean("dw").alias("forecast"))
        .agg(F.count("*").alias("stores"))
        .filter("forecast IS NOT NULL")
    )
    peer_window = Window.partitionBy("product_id", "dw")
    in_upper_half = F.sum("stores").over(peer_window.orderBy("forecast")) * 2 >= F.sum(
        "stores"
    ).over(peer_window)
    medians = (
        histogram.withColumn("candidate", F.when(in_upper_half, F.col("forecast")))
        .groupBy("product_id", "dw")
        .agg(F.sum("stores").alias("peer_count"), F.min("candidate").alias("median"))
    )
    return join_skewed_lookup(
        planning_week(new_series, F.lit(week.first_day)),
        medians,
        ["product_id", "dw"],
        "left",
    ).select(
        "sale_plan_date",
        "dw",
        *SERIES_KEY,
        or_zero("peer_count").alias("peer_count"),
        or_zero("median").cast("int").alias("sale_plan_count"),
    )
