"""Lightweight per-series models implemented as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import Day, Period, parse_date, validate_integer
from shelfcast.functions.arithmetic import to_exact_decimal, safe_divide
from shelfcast.operators.forecast import history, planning_week
from shelfcast.operators.series import (
    SERIES_KEY,
    series_day_window,
    daily_metrics_by_series,
)


def seasonal_smoothing_forecast(
    sale: DataFrame,
    first_plan_day: Day,
    level_gain: float = 0.15,
    weekday_gain: float = 0.25,
) -> DataFrame:
    """Forecast one week using exponential smoothing with additive weekday effects.

    Each day's forecast error updates the level with smoothing factor ``level_gain`` and that weekday's
    effect with ``weekday_gain``, so recent sales carry more weight than older ones.
    """
    first_plan_day = parse_date(first_plan_day, "first_plan_day")

    def update_state(state: Column, observation: Column) -> Column:
        weekday_index = observation["slot"]
        error = (
            observation["sold"]
            - state["level"]
            - F.get(state["effects"], weekday_index)
        )
        effects = F.transform(
            state["effects"],
            lambda effect, index: F.when(
                index == weekday_index, effect + error * weekday_gain
            ).otherwise(effect),
        )
        return F.struct(
            (state["level"] + error * level_gain).alias("level"),
            effects.alias("effects"),
        )

    # The level is initialized to the first daily total, so the first update is a no-op.
    initial_state = F.expr(
        "struct(double(days[0].sold) AS level, array_repeat(0D, 7) AS effects)"
    )
    fitted_df = (
        daily_metrics_by_series(sale=history(sale, first_plan_day))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("day", F.weekday("day").alias("slot"), "sold"))
            ).alias("days")
        )
        .select(
            *SERIES_KEY,
            F.inline(F.array(F.aggregate("days", initial_state, update_state))),
        )
    )
    return planning_week(fitted_df, F.lit(first_plan_day)).selectExpr(
        "sale_plan_date",
        *SERIES_KEY,
        "greatest(level + element_at(effects, dw), 0D) AS forecast",
    )


def slow_mover_forecast(
    sale: DataFrame, first_plan_day: Day, gain: float = 0.1
) -> DataFrame:
    """Estimate a daily demand rate with Croston's method for series that sell on at most half their days.

    Demand size and the interval between sales are smoothed separately. A mean of non-zero days
    would forecast a sale every day and overstock these products.
    """
    first_plan_day = parse_date(first_plan_day, "first_plan_day")
    daily_df = daily_metrics_by_series(
        sale=history(sale, first_plan_day).fillna(0, "sale_count")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    day_window = series_day_window()
    demand_df = (
        daily_df.withColumn("first_row", F.min("day").over(series_window))
        .withColumn(
            "selling_days",
            F.count(F.when(F.col("sold") > 0, 1)).over(series_window).cast("int"),
        )
        .filter("sold > 0 AND selling_days >= 2")
        .filter(
            F.col("selling_days") * 2 <= F.datediff(F.lit(first_plan_day), "first_row")
        )
        .withColumn("turn", F.row_number().over(day_window))
        .withColumn(
            "gap",
            F.datediff(
                "day",
                F.coalesce(F.lag("day").over(day_window), F.date_sub("first_row", 1)),
            ),
        )
    )
    # In closed form, exponential smoothing is a weighted sum whose weights decay with each later sale.
    weight = F.when(F.col("turn") == 1, 1.0).otherwise(gain) * F.pow(
        F.lit(1 - gain), F.expr("selling_days - turn")
    )
    return (
        demand_df.groupBy(*SERIES_KEY, "selling_days")
        .agg(
            F.sum(weight * F.col("sold")).alias("sale_size"),
            F.sum(weight * F.col("gap")).alias("interval_days"),
        )
        .withColumn("daily_rate", F.col("sale_size") / F.col("interval_days"))
    )


def fit_series_trend(sale: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares line to each series that has at least three daily totals in ``period``.

    ``start_level`` is the fitted value on the day after the period. The sums use exact arithmetic to
    distinguish a constant series from a nearly constant one.
    """
    sums_df = (
        daily_metrics_by_series(sale=sale.filter(period.holds("sale_date")))
        .select(
            *SERIES_KEY,
            (F.datediff("day", F.lit(period.last_day)) - 1).cast("bigint").alias("x"),
            "sold",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("x").alias("x"),
            F.expr("sum(x * x)").alias("xx"),
            to_exact_decimal(F.sum("sold")).alias("y"),
            to_exact_decimal(F.expr("sum(x * sold)")).alias("xy"),
            F.sum(to_exact_decimal("sold") * to_exact_decimal("sold")).alias("yy"),
        )
        .filter("n >= 3")
    )
    covariance = F.expr("double(n * xy - x * y)")
    return sums_df.withColumn("slope", covariance / F.expr("n * xx - x * x")).select(
        *SERIES_KEY,
        F.col("n").cast("int").alias("day_count"),
        "slope",
        F.expr("(double(y) - slope * x) / n AS start_level"),
        safe_divide(
            F.col("slope") * covariance, F.expr("double(n * yy - y * y)")
        ).alias("r_squared"),
    )


def detect_level_shift(sale: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the change point that best splits each series into two segments of at least ``min_days`` daily totals.

    With k of n totals before the split, the explained sum of squares is contrast^2 / (n k (n - k)),
    where contrast = n * (units before) - k * (all units). Running sums compute this for
    every k in one pass.
    """
    validate_integer(min_days, "min_days", at_least=1)
    series_window = Window.partitionBy(*SERIES_KEY)
    preceding_window = series_day_window().rowsBetween(Window.unboundedPreceding, -1)
    splits_df = (
        daily_metrics_by_series(sale=sale)
        .withColumns(
            {
                "k": F.count("*").over(preceding_window),
                "before": F.sum("sold").over(preceding_window),
                "n": F.count("*").over(series_window),
                "units": F.sum("sold").over(series_window),
            }
        )
        .withColumn(
            "squares", F.sum(F.expr("pow(sold - units / n, 2)")).over(series_window)
        )
        .filter(f"squares > 0 AND k >= {min_days} AND n - k >= {min_days}")
        .selectExpr("*", "n * before - k * units AS contrast", "k * (n - k) AS balance")
        .withColumn("score", F.expr("pow(contrast, 2) / balance"))
    )
    # Shortlist splits by floating-point score, then rank near-ties by exact integer quotient and fractional part.
    contrast_squared = to_exact_decimal("contrast") * to_exact_decimal("contrast")
    remainder = contrast_squared % F.col("balance")
    exact_rank_window = series_window.orderBy(
        F.desc((contrast_squared - remainder) / F.col("balance")),
        F.desc(remainder.cast("double") / F.col("balance")),
        "day",
    )
    return (
        splits_df.withColumn("best_score", F.max("score").over(series_window))
        .filter("score >= best_score * (1 - 1e-9)")
        .withColumn("place", F.row_number().over(exact_rank_window))
        .filter("place = 1")
        .selectExpr(
            *SERIES_KEY,
            "day AS shift_date",
            "before / k AS mean_before",
            "(units - before) / (n - k) AS mean_after",
            "score / n / squares AS explained",
        )
    )
