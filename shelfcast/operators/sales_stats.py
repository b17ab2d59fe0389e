"""Sales history statistics: weekday patterns, trends, outliers and best sellers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import ALL_STORES_SCOPE, Scope, validate_integer
from shelfcast.functions.arithmetic import (
    to_exact_decimal,
    safe_divide,
    total,
    truncated_mean,
)
from shelfcast.functions.dates import WEEKDAY_NAMES, WEEKDAYS, plan_week_start, weekday
from shelfcast.operators.forecast import weekday_mean, weekday_aggregates
from shelfcast.operators.portions import PartitionPlan, is_skewed
from shelfcast.operators.series import SERIES_KEY, daily_metrics_by_series
from shelfcast.operators.skew import (
    join_skewed_lookup,
    repeat_rows,
    with_running_totals,
)
from shelfcast.sources.scratch import materialize

_SERIES_WEEKDAY_KEY = [*SERIES_KEY, "dw"]


def sales_summary(sale: DataFrame, scope: Scope = ALL_STORES_SCOPE) -> DataFrame:
    """Return the count, total, truncated mean, minimum and maximum of non-zero sales per series and stored weekday."""
    mean = truncated_mean(F.sum("sale_count"), F.count("*")).cast(
        sale.schema["sale_count"].dataType
    )
    return (
        scope.narrow(sale)
        .filter("sale_count <> 0")
        .groupBy(*SERIES_KEY, "dw")
        .agg(
            F.count("*").alias("sale_days"),
            F.sum("sale_count").alias("total_count"),
            mean.alias("avg_dw_count"),
            F.min("sale_count").alias("min_dw_count"),
            F.max("sale_count").alias("max_dw_count"),
        )
    )


def weekday_sales_stats(
    sale: DataFrame,
    scope: Scope = ALL_STORES_SCOPE,
    dw: int | None = None,
    crowd: int = 10_000,
) -> DataFrame:
    """Return each non-zero sale with the mean, minimum and maximum of its series and weekday, newest first.

    A window computes the statistics in one shuffle, but puts each (series, weekday) group in a single task.
    Rows are therefore counted eagerly, and groups skewed by more than ``crowd`` rows are joined to their
    aggregates instead. Both paths give the same result.
    """
    sales_df = scope.narrow(sale).filter("sale_count <> 0")
    if dw is not None:
        sales_df = sales_df.filter(F.col("dw") == validate_integer(dw, "dw"))
    is_hot_key = is_skewed(
        sales_df, _SERIES_WEEKDAY_KEY, validate_integer(crowd, "crowd", at_least=1)
    )
    # With this key order, each date's rows leave the window already sorted, which makes the final shuffle smaller.
    weekday_window = Window.partitionBy("dw", "product_id", "branch_id")
    mean = truncated_mean(
        F.sum("sale_count").over(weekday_window), F.count("*").over(weekday_window)
    )
    stat_cols = {
        "avg_dw_count": mean.cast(sale.schema["sale_count"].dataType),
        "min_dw_count": F.min("sale_count").over(weekday_window),
        "max_dw_count": F.max("sale_count").over(weekday_window),
    }
    regular_df = sales_df.filter(~is_hot_key)
    skewed_df = sales_df.filter(is_hot_key)
    return (
        regular_df.withColumns(stat_cols).unionByName(
            join_skewed_lookup(
                skewed_df, sales_summary(skewed_df), _SERIES_WEEKDAY_KEY
            ).select(*sale.columns, *stat_cols)
        )
        # The partition ID acts as a salt, letting the sort spread a heavily duplicated row over several tasks.
        .orderBy(
            F.desc("sale_date"), "product_id", "branch_id", "dw", F.spark_partition_id()
        )
    )


def weekday_profile(sale: DataFrame) -> DataFrame:
    """Return each series' weekday means as seven columns, plus its peak weekday (the earliest on a tie)."""
    means = F.transform(F.lit(list(WEEKDAYS)), lambda dw: weekday_mean(dw).cast("int"))
    return (
        sale.filter("sale_count <> 0 AND dw BETWEEN 1 AND 7")
        .groupBy(*SERIES_KEY)
        .agg(*weekday_aggregates())
        .withColumn("means", means)
        .selectExpr(
            *SERIES_KEY,
            *(f"means[{index}] AS {name}" for index, name in enumerate(WEEKDAY_NAMES)),
            "int(array_position(means, array_max(means))) AS peak_dw",
        )
    )


def aggregate_weekly_units(sale: DataFrame) -> DataFrame:
    """Sum the units sold per series and plan week."""
    return sale.groupBy(
        *SERIES_KEY, plan_week_start("sale_date").alias("week_start")
    ).agg(total("sale_count").alias("units"))


def weekly_sales_trend(sale: DataFrame, moving_weeks: int = 4) -> DataFrame:
    """Return each series' sales per plan week with growth and a moving average, filling gaps with zero."""
    validate_integer(moving_weeks, "moving_weeks", at_least=1)
    week_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    days_to_next = F.coalesce(
        F.datediff(F.lead("week_start").over(week_window), "week_start"), F.lit(7)
    )
    return (
        aggregate_weekly_units(sale)
        .withColumn("days_to_next", days_to_next)
        .withColumn("days_later", F.expr("explode(sequence(0, days_to_next - 7, 7))"))
        .selectExpr(
            *SERIES_KEY,
            "date_add(week_start, days_later) AS week_start",
            "if(days_later = 0, units, 0) AS units",
        )
        .withColumn("previous_units", F.lag("units").over(week_window))
        .withColumn(
            "growth",
            safe_divide(F.col("units") - F.col("previous_units"), "previous_units"),
        )
        .withColumn(
            "moving_mean",
            F.avg("units").over(week_window.rowsBetween(1 - moving_weeks, 0)),
        )
    )


def top_products_per_branch(sale: DataFrame, places: int = 5) -> DataFrame:
    """Return each store's best-selling products per plan week, with their rank in the previous week."""
    rank_window = Window.partitionBy("week_start", "branch_id").orderBy(
        F.desc("units"), "product_id"
    )
    week_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    ranked_last_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    return (
        aggregate_weekly_units(sale)
        .filter("units > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "previous_place", F.when(ranked_last_week, F.lag("place").over(week_window))
        )
        .filter(F.col("place") <= validate_integer(places, "places", at_least=1))
        .select(
            "week_start", "branch_id", "place", "product_id", "units", "previous_place"
        )
    )


def _middle_values(value: str) -> list[Column]:
    """Build aggregates for the lower and upper median from the cumulative count ``reached`` and ``group_rows``."""
    midpoint_conditions = ("2 * reached >= group_rows", "2 * reached > group_rows")
    return [
        F.min(F.when(F.expr(condition), F.col(value).cast("double")))
        for condition in midpoint_conditions
    ]


def _with_median_single_task(histogram: DataFrame, value: str, name: str) -> DataFrame:
    """Add the exact median of ``value`` per series and weekday as column ``name``.

    In ``histogram``, ``copies`` is a row's frequency and ``group_rows`` is the total frequency of its group.
    """
    group_window = Window.partitionBy(*_SERIES_WEEKDAY_KEY)
    lower, upper = (middle.over(group_window) for middle in _middle_values(value))
    cumulative_df = histogram.withColumn(
        "reached", F.sum("copies").over(group_window.orderBy(value))
    )
    return cumulative_df.withColumn(name, (lower + upper) / 2).drop("reached")


def _with_median_distributed(histogram: DataFrame, value: str, name: str) -> DataFrame:
    """Add the same median as :func:`_with_median_single_task`, for groups too large for one task."""
    cumulative_df = with_running_totals(
        histogram,
        _SERIES_WEEKDAY_KEY,
        [value, "sale_date", "sale_count"],
        reached="copies",
    )
    lower, upper = _middle_values(value)
    medians_df = cumulative_df.groupBy(*_SERIES_WEEKDAY_KEY).agg(
        ((lower + upper) / 2).alias(name)
    )
    return join_skewed_lookup(
        cumulative_df.drop("reached"), medians_df, _SERIES_WEEKDAY_KEY
    )


def sales_outliers(
    sale: DataFrame, threshold: float = 5, min_rows: int = 5, crowd: int = 100_000
) -> DataFrame:
    """Return sales more than ``threshold`` median absolute deviations from their series' weekday median.

    Medians are computed over distinct rows weighted by frequency, so duplicates add no sorting cost. A
    (series, weekday) group with more than ``crowd`` rows is sorted across tasks, with the same result.
    """
    validate_integer(crowd, "crowd", at_least=1)
    sale_cols = ["sale_date", *SERIES_KEY, "sale_count"]

    def find_outliers(
        histogram: DataFrame, with_median: Callable[[DataFrame, str, str], DataFrame]
    ) -> DataFrame:
        median_df = with_median(
            histogram.filter(F.col("group_rows") >= min_rows),
            "sale_count",
            "median_count",
        )
        distances_df = median_df.withColumn(
            "distance", F.abs(F.col("sale_count") - F.col("median_count"))
        )
        return (
            with_median(distances_df, "distance", "deviation")
            .filter(F.col("distance") > F.greatest("deviation", F.lit(1.0)) * threshold)
            .select(*sale_cols, "median_count", "deviation", "copies")
        )

    sales_df = sale.filter("sale_count <> 0").select(
        *sale_cols, weekday("sale_date").alias("dw")
    )
    partition_plan = PartitionPlan.of(sales_df, *_SERIES_WEEKDAY_KEY)
    copies = F.count("*").alias("copies")
    group_sizes_df = partition_plan.aggregate(
        sales_df, _SERIES_WEEKDAY_KEY, F.count("*").alias("group_rows")
    )
    hot_keys_df = materialize(group_sizes_df.filter(F.col("group_rows") > crowd))
    regular_counts_df = partition_plan.aggregate(
        sales_df.join(hot_keys_df, _SERIES_WEEKDAY_KEY, "left_anti"),
        sales_df.columns,
        copies,
    )
    regular_df = partition_plan.deal(regular_counts_df).withColumn(
        "group_rows", F.sum("copies").over(Window.partitionBy(*_SERIES_WEEKDAY_KEY))
    )
    skewed_df = (
        sales_df.join(hot_keys_df, _SERIES_WEEKDAY_KEY)
        .groupBy(*sales_df.columns, "group_rows")
        .agg(copies)
    )
    return repeat_rows(
        find_outliers(regular_df, _with_median_single_task).union(
            find_outliers(skewed_df, _with_median_distributed)
        )
    )


def special_day_index(sale: DataFrame) -> DataFrame:
    """Compare chain-wide sales per product and date with the same stores' mean on other dates of that weekday."""
    weekday_window = Window.partitionBy(*SERIES_KEY, weekday("day"))
    baseline = truncated_mean(
        F.sum("sold").over(weekday_window) - F.col("sold"),
        F.count("*").over(weekday_window) - 1,
    )
    return (
        daily_metrics_by_series(sale=sale)
        .withColumn("baseline", baseline)
        .filter("baseline IS NOT NULL")
        .groupBy("product_id", F.col("day").alias("sale_date"))
        .agg(
            F.count("*").alias("branch_count"),
            F.sum("sold").alias("actual_units"),
            F.sum("baseline").alias("baseline_units"),
        )
        .withColumn("sales_index", safe_divide("actual_units", "baseline_units"))
    )


def abc_xyz_classes(sale: DataFrame) -> DataFrame:
    """Classify each store's products by share of volume (A, B, C) and demand variability (X, Y, Z).

    A covers the first 80% of a store's units and B the next 15%. The coefficient of variation of daily
    sales is at most 0.5 for X and at most 1 for Y. Thresholds are compared as integers to avoid rounding errors.
    """
    series_stats_df = (
        daily_metrics_by_series(sale=sale)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("sold").alias("units"),
            (
                F.sum(to_exact_decimal("sold") * to_exact_decimal("sold"))
                * F.count("*")
            ).alias("scaled_squares"),
        )
        .filter("units > 0")
        .withColumn(
            "units_squared", to_exact_decimal("units") * to_exact_decimal("units")
        )
        .withColumn("spread", F.col("scaled_squares") - F.col("units_squared"))
    )
    store_window = Window.partitionBy("branch_id")
    rank_window = store_window.orderBy(F.desc("units"), "product_id")
    return series_stats_df.withColumns(
        {
            "volume_rank": F.row_number().over(rank_window),
            "ahead": to_exact_decimal(
                F.sum("units").over(rank_window) - F.col("units")
            ),
            "store_units": to_exact_decimal(F.sum("units").over(store_window)),
        }
    ).selectExpr(
        *SERIES_KEY,
        "units",
        "volume_rank",
        """CASE WHEN ahead * 100 < store_units * 80 THEN 'A'
                WHEN ahead * 100 < store_units * 95 THEN 'B' ELSE 'C' END AS abc""",
        "sqrt(double(spread)) / units AS variation",
        "CASE WHEN spread * 4 <= units_squared THEN 'X' WHEN spread <= units_squared THEN 'Y' ELSE 'Z' END AS xyz",
    )


def estimate_demand_quantiles(sale: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of non-zero daily sales per product and weekday.

    The estimates come from mergeable sketches with a relative rank error of at most ``rank_error``.
    """
    quantiles = F.percentile_approx(
        "sale_count", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        sale.filter("sale_count <> 0")
        .groupBy("product_id", weekday("sale_date").alias("dw"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("at"))
        .selectExpr(
            "product_id",
            "dw",
            "row_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
