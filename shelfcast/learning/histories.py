"""Correct the shelf study and booked sales histories for stockouts, with one substitution rate per product family.

A family's rate is the surplus (sales above expectation) of its in-stock products while another member was out of
stock, divided by the shortfall of the out-of-stock products. Both are net sums, so daily noise cancels out. The
histories are recorded differently and cover different seasons, so each is fitted and corrected separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import at_least_zero, safe_divide
from shelfcast.learning.substitution import (
    estimate_true_demand,
    filter_stockout_shelves,
    with_expected_sales,
)
from shelfcast.operators.portions import PartitionPlan, repartition_by_date
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    union_by_name,
)
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table

# Pseudo-count, in units, added to each family's shortfall to shrink rates based on few stockouts toward 0.
_SHORTFALL_PRIOR = 50


def build_histories_by_source(
    shelf_day_df: DataFrame, sale_df: DataFrame, remain_df: DataFrame
) -> dict[str, DataFrame]:
    """Return each source's daily history, limited to days with a stockout or recorded sales. Null ``sold`` becomes 0.

    Booked sales are summed per series and day. Shelf study reports are deduplicated by taking the minimum values.
    """
    reports_df = shelf_day_df.withColumnRenamed("shelf_date", "day")
    study_df = PartitionPlan.of(reports_df, *SERIES_KEY).aggregate(
        reports_df,
        [*SERIES_KEY, "day"],
        F.min("sale_count").alias("sold"),
        F.min("remain_count").alias("counted"),
    )
    return {
        source: daily_df.filter("sold IS NOT NULL OR counted <= 0").selectExpr(
            *SERIES_KEY,
            "day",
            "coalesce(sold, 0L) AS sold",
            "coalesce(counted <= 0, false) AS is_sold_out",
        )
        for source, daily_df in (
            ("shelf_day", study_df),
            ("sale", aggregate_daily_metrics(sale=sale_df, remain=remain_df)),
        )
    }


def fit_family_rates(daily_df: DataFrame) -> DataFrame:
    """Estimate a ``substitution_rate`` between 0 and 1 for each ``family`` from daily actual and expected sales.

    ``shelf_days`` is the sample size: the store-days on which some, but not all, of the family was out of stock.
    Families with no such days are omitted. ``standard_error`` refers to the unregularized surplus/shortfall ratio.
    """
    stockout_days_df = (
        filter_stockout_shelves(daily_df)
        .groupBy("family", "branch_id", "day")
        .agg(
            F.expr("sum(if(is_sold_out, expected - sold, NULL)) AS missed"),
            F.sum("surplus").alias("surplus"),
            F.sum("on_offer").alias("offered"),
        )
        .filter("missed IS NOT NULL AND offered > 0")
    )
    shortfall = F.sum("missed")
    surplus = F.sum("surplus")
    ratio = safe_divide(surplus, shortfall)
    sum_yy, sum_xy, sum_xx = (
        F.expr(f"sum({term})")
        for term in ("surplus * surplus", "surplus * missed", "missed * missed")
    )
    smoothed_rate = F.when(shortfall > 0, surplus / (shortfall + _SHORTFALL_PRIOR))
    return stockout_days_df.groupBy("family").agg(
        F.count("*").alias("shelf_days"),
        shortfall.alias("shortfall_units"),
        surplus.alias("surplus_units"),
        F.least(at_least_zero(smoothed_rate), F.lit(1.0)).alias("substitution_rate"),
        safe_divide(
            F.sqrt(at_least_zero(sum_yy - 2 * ratio * sum_xy + ratio * ratio * sum_xx)),
            shortfall,
        ).alias("standard_error"),
    )


def clean_histories(database: Database) -> Table:
    """Fit per-family substitution rates on the shelf study and booked sales, and correct both for stockouts.

    Rates are saved to ``models/family_substitution`` and histories to ``clean_histories``, each with a ``source`` column.
    ``clean_units`` is ``sold_units`` plus ``lost_units`` (from the series' own stockouts) minus ``gained_units`` (from
    stockouts of other products in its family). Only products in the catalogue are assigned a family.
    """
    catalogued_df = database["product_family"].join(
        database["product"], "product_id", "left_semi"
    )
    families_df = catalogued_df.withColumnRenamed("family_id", "family")
    shelf_day_df = database["shelf_day"]
    sale_df = database["sale"]
    remain_df = database["remain"]
    rate_dfs, cleaned_dfs = [], []
    for source, history_df in build_histories_by_source(
        shelf_day_df, sale_df, remain_df
    ).items():
        daily_df = with_expected_sales(history_df, families_df)
        rates_df = materialize(fit_family_rates(daily_df))
        rate_dfs.append(
            rates_df.selectExpr(
                f"'{source}' AS source",
                "bigint(family) AS family_id",
                "* EXCEPT (family)",
            )
        )
        cleaned_dfs.append(
            estimate_true_demand(daily_df, rates_df, by="family").selectExpr(
                f"'{source}' AS source",
                "sale_date",
                *SERIES_KEY,
                "sale_count AS sold_units",
                "lost_units",
                "gained_units",
                "demand_units AS clean_units",
            )
        )
    database.save("models/family_substitution", union_by_name(rate_dfs))
    dates_df = (
        shelf_day_df.select("shelf_date")
        .union(sale_df.select("sale_date"))
        .union(remain_df.select("remain_date"))
    )
    output_df = repartition_by_date(
        union_by_name(cleaned_dfs), "sale_date", *SERIES_KEY, dates=dates_df
    )
    return database.save("clean_histories", output_df, "sale_date", arranged=True)
