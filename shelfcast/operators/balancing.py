"""Rescale a weekly plan to recent sales totals using iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import Period
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.sources.scratch import materialize


class ConvergenceError(RuntimeError):
    """Raised when fitting does not converge to both the store totals and the product totals."""


def _scale_to_store_totals(cells: DataFrame) -> DataFrame:
    """Apply each row's ``product_factor``, then scale every store's plan to match its total units sold."""
    store_window = Window.partitionBy("branch_id")
    scaled_units = F.col("planned_units") * F.col("product_factor")
    return cells.withColumn(
        "branch_factor",
        F.sum("sold_units").over(store_window) / F.sum(scaled_units).over(store_window),
    ).select(
        *SERIES_KEY,
        "planned_units",
        "sold_units",
        "branch_factor",
        "product_factor",
        (scaled_units * F.col("branch_factor")).alias("balanced_units"),
    )


def plan_balancing(
    sales_plan: DataFrame,
    sale: DataFrame,
    period: Period,
    tolerance: float = 0.0009,
    max_sweeps: int = 500,
) -> DataFrame:
    """Scale the plan by a factor per store and per product until both totals match the previous period's sales.

    Runs iterative proportional fitting over the series that have both a plan and sales. Raises
    :class:`ConvergenceError` if any total's relative error exceeds ``tolerance`` after ``max_sweeps`` iterations.
    """
    previous_period = Period.before(period.first_day, period.day_count)
    planned = sales_plan.filter(period.holds("sale_plan_date")).select(
        *SERIES_KEY, "sale_plan_count"
    )
    sold = sale.filter(previous_period.holds("sale_date")).select(
        *SERIES_KEY, "sale_count"
    )
    cells = materialize(
        union_by_name([planned, sold])
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("sale_plan_count").alias("planned_units"),
            F.sum("sale_count").alias("sold_units"),
        )
        .filter("planned_units > 0 AND sold_units > 0")
    )
    # Cache partitioned by store so each iteration shuffles only partial sums per product. AQE does not
    # size cached partitions, but it has just sized the materialized files, so reuse the file count.
    by_store = cells.repartition(max(len(cells.inputFiles()), 1), "branch_id").persist()
    try:
        fitted = _scale_to_store_totals(
            by_store.withColumn("product_factor", F.lit(1.0))
        )
        for _ in range(max_sweeps):
            product_ratios = materialize(
                fitted.groupBy("product_id").agg(
                    F.max("product_factor").alias("product_factor"),
                    (F.sum("balanced_units") / F.sum("sold_units")).alias("excess"),
                )
            )
            if product_ratios.filter(F.abs(F.col("excess") - 1) > tolerance).isEmpty():
                return fitted
            factors = product_ratios.selectExpr(
                "product_id", "product_factor / excess AS product_factor"
            )
            fitted = _scale_to_store_totals(by_store.join(factors, "product_id"))
    finally:
        by_store.unpersist()
    raise ConvergenceError(
        f"product totals are still off by more than {tolerance} after {max_sweeps} sweeps"
    )
