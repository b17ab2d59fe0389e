"""Sales plan evaluation: forecast accuracy, backtests, revision diffs and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import Day, Period, validate_integer
from shelfcast.functions.arithmetic import safe_divide
from shelfcast.functions.dates import (
    WEEKDAYS,
    build_weekday_array,
    plan_week_start,
    weekday,
)
from shelfcast.operators.forecast import mean_forecast, history, weekday_aggregates
from shelfcast.operators.portions import PartitionPlan
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    union_by_name,
)


def forecast_accuracy(sale: DataFrame, sales_plan: DataFrame) -> DataFrame:
    """Compute the plan's weighted absolute percentage error (WAPE) and bias at series, store, product and chain level.

    Only days with both an actual and a planned count are compared.
    """
    first_plan_date = sales_plan.agg(F.min("sale_plan_date")).scalar()
    measures = {
        "compared_days": F.count("*"),
        "actual_units": F.sum("sold"),
        "planned_units": F.sum("planned"),
        "abs_error": F.sum(F.abs(F.col("planned") - F.col("sold"))),
        "volume": F.sum(F.abs("sold")),
    }
    level = F.get(
        F.lit(["series", "branch", "product", "chain"]), F.grouping_id().cast("int")
    )
    return (
        aggregate_daily_metrics(
            sale=sale.filter(F.col("sale_date") >= first_plan_date),
            sales_plan=sales_plan,
        )
        .filter("sold IS NOT NULL AND planned IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*SERIES_KEY)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select(
            "level",
            *SERIES_KEY,
            *measures,
            safe_divide("abs_error", "volume").alias("wape"),
            safe_divide(F.col("planned_units") - F.col("actual_units"), "volume").alias(
                "bias"
            ),
        )
        .drop("volume")
    )


def _cumulative_sum_at_lag(metric: str, weeks: int) -> Column:
    """Sum ``metric`` per weekday over the series' earlier weeks, excluding the most recent ``weeks`` weeks."""
    return build_weekday_array(
        f"coalesce(sum(element_at({metric}, {{dw}})) OVER (PARTITION BY branch_id, product_id "
        f"ORDER BY week_start RANGE BETWEEN UNBOUNDED PRECEDING AND {7 * (weeks + 1)} PRECEDING), 0)"
    )


def _absolute_forecast_error(weeks: int) -> Column:
    """Compute the absolute error on weekday ``dw`` when it is forecast from the preceding ``weeks`` weeks."""
    units, nonzero_count = (
        F.expr(f"{metric}_0[dw - 1] - {metric}_{weeks}[dw - 1]")
        for metric in ("units", "basis")
    )
    error = F.abs(F.col("sold") - mean_forecast(units, nonzero_count))
    return F.struct(F.lit(7 * weeks).alias("window_days"), error.alias("abs_error"))


def history_window_backtest(
    sale: DataFrame, window_weeks: Sequence[int] = (2, 5, 8)
) -> DataFrame:
    """Backtest the weekly forecast with each history window length and flag the best one per product.

    All lengths are evaluated on the same days: those in weeks with enough prior history for the longest window.
    """
    window_weeks = sorted(
        {validate_integer(weeks, "window_weeks", at_least=1) for weeks in window_weeks}
    )
    first_test_date = F.date_add(
        sale.agg(F.min("sale_date")).scalar(), 7 * window_weeks[-1]
    )
    partition_plan = PartitionPlan.of(sale, *SERIES_KEY)
    weekly_totals = partition_plan.aggregate(
        sale.withColumn("true_dw", weekday("sale_date")),
        [*SERIES_KEY, plan_week_start("sale_date").alias("week_start")],
        *weekday_aggregates(),
        build_weekday_array("sum(if(true_dw = {dw}, sale_count, NULL))").alias(
            "actual"
        ),
    )
    cumulative_sums = {
        f"{metric}_{weeks}": _cumulative_sum_at_lag(metric, weeks)
        for weeks in (0, *window_weeks)
        for metric in ("units", "basis")
    }
    rank_window = Window.partitionBy("product_id").orderBy("abs_error", "window_days")
    return (
        partition_plan.deal(weekly_totals)
        .withColumns(cumulative_sums)
        .filter(F.col("week_start") >= first_test_date)
        .withColumn("dw", F.explode(F.lit(list(WEEKDAYS))))
        .withColumn("sold", F.element_at("actual", F.col("dw")))
        .filter("sold IS NOT NULL")
        .select(
            "product_id",
            F.inline(F.array(*map(_absolute_forecast_error, window_weeks))),
        )
        .groupBy("product_id", "window_days")
        .agg(F.count("*").alias("test_days"), F.sum("abs_error").alias("abs_error"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def plan_revision_diff(old_plan: DataFrame, new_plan: DataFrame) -> DataFrame:
    """Return the series and days on which two plans differ, labelled 'added', 'removed' or 'changed'."""
    key = ["sale_plan_date", *SERIES_KEY]
    combined_plans = union_by_name(
        [
            old_plan.selectExpr(*key, "sale_plan_count AS old_count"),
            new_plan.selectExpr(*key, "sale_plan_count AS new_count"),
        ]
    )
    return (
        combined_plans.groupBy(*key)
        .agg(
            F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count")
        )
        .filter("old_count IS DISTINCT FROM new_count")
        .selectExpr(
            "*",
            "coalesce(new_count, 0) - coalesce(old_count, 0) AS difference",
            """CASE WHEN old_count IS NULL THEN 'added'
                    WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS revision""",
        )
    )


def plan_coverage_gaps(
    sale: DataFrame,
    sales_plan: DataFrame,
    period: Period,
    first_analyze_day: Day | None = None,
) -> DataFrame:
    """Find series that have past sales but are missing plan days in ``period``, and so would be under-shipped."""
    active_series = (
        history(sale, period.first_day, first_analyze_day)
        .filter("sale_count > 0")
        .groupBy(*SERIES_KEY)
        .agg(F.max("sale_date").alias("last_sale_date"))
    )
    planned_series = (
        sales_plan.filter(
            period.holds("sale_plan_date") & F.col("sale_plan_count").isNotNull()
        )
        .groupBy(*SERIES_KEY)
        .agg(F.collect_set("sale_plan_date").alias("planned_dates"))
    )
    expected_dates = F.sequence(F.lit(period.first_day), F.lit(period.last_day))
    return (
        active_series.join(planned_series, SERIES_KEY, "left")
        .withColumn(
            "missing",
            F.coalesce(F.array_except(expected_dates, "planned_dates"), expected_dates),
        )
        .selectExpr(
            *SERIES_KEY,
            "last_sale_date",
            "size(missing) AS missing_days",
            "array_min(missing) AS first_missing_date",
        )
        .filter("missing_days > 0")
    )
