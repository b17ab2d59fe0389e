"""Cold-start demand prediction for a product in a store that has never carried it.

A series' daily sales rate is modelled as the chain-wide base rate times a product factor and a
store factor. Stores and products not seen in training default to a factor of 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import Day, parse_date, validate_integer
from shelfcast.functions.arithmetic import at_least_zero, or_zero
from shelfcast.learning.storage import report_metrics
from shelfcast.operators.series import (
    SERIES_KEY,
    union_by_name,
    daily_metrics_by_series,
)
from shelfcast.operators.skew import join_skewed_lookup
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize

# Offset added before the log transform to avoid log(0) for series with no sales.
_RATE_FLOOR = 0.1
# Pseudo-counts, in series, that shrink effects with few observations toward 0. Products vary much
# more than stores, so they are regularized less.
_SHRINKAGE = {"product_id": 0.2, "branch_id": 2.0}
# Age in days at which an observation's weight in its series' rate decays to a quarter.
_DECAY_DAYS = 21
_BASELINE_DAYS = 35


def _estimate_effects(
    residuals_df: DataFrame, key: str, other_effects_df: DataFrame
) -> DataFrame:
    """Estimate the ``effect`` of each ``key`` value from the residuals, holding the other key's effects fixed."""
    residual_sum = F.sum(F.col("residual") - or_zero("effect"))
    return (
        join_skewed_lookup(
            residuals_df, other_effects_df, other_effects_df.columns[:1], "left"
        )
        .groupBy(key)
        .agg((residual_sum / (F.count("*") + _SHRINKAGE[key])).alias("effect"))
    )


def _optimal_effect_shift() -> Column:
    """Aggregate function: return the optimal constant to shift from all store effects to all product effects.

    The shift changes only the regularization penalty, not the predictions, so ALS alone would converge to it slowly.
    """
    is_store = F.col("branch_id").isNotNull()
    signed_shrinkage = F.when(is_store, _SHRINKAGE["branch_id"]).otherwise(
        -_SHRINKAGE["product_id"]
    )
    return or_zero(
        F.sum(signed_shrinkage * F.col("effect")) / F.sum(F.abs(signed_shrinkage))
    )


def fit_listing_model(
    rates_df: DataFrame, tolerance: float = 0.002, max_sweeps: int = 200
) -> DataFrame:
    """Fit log-scale effects to each series' daily ``rate`` by alternating least squares (ALS).

    Iterates until no store effect changes by more than ``tolerance``, and raises after ``max_sweeps`` iterations.
    Returns one ``effect`` row per ``product_id`` and per ``branch_id``, plus an intercept row with both ids null.
    """
    log_rates_df = rates_df.select(
        *SERIES_KEY, F.ln(F.col("rate") + _RATE_FLOOR).alias("log_rate")
    )
    intercept = log_rates_df.agg(or_zero(F.avg("log_rate"))).first()[0]
    residuals_df = log_rates_df.withColumn("residual", F.col("log_rate") - intercept)
    store_effects_df = residuals_df.selectExpr("branch_id", "0D AS effect").limit(0)
    for _ in range(validate_integer(max_sweeps, "max_sweeps", at_least=1)):
        product_effects_df = _estimate_effects(
            residuals_df, "product_id", store_effects_df
        )
        updated_df = _estimate_effects(
            residuals_df, "branch_id", product_effects_df
        ).join(store_effects_df.toDF("branch_id", "before"), "branch_id", "left")
        model_df = materialize(
            union_by_name(
                [
                    product_effects_df,
                    updated_df.withColumn(
                        "change", F.abs(F.col("effect") - or_zero("before"))
                    ),
                ]
            )
        )
        max_change, shift = model_df.agg(
            or_zero(F.max("change")), _optimal_effect_shift()
        ).first()
        if max_change <= tolerance:
            intercept_df = rates_df.sparkSession.range(1, numPartitions=1).select(
                F.lit(intercept).alias("effect")
            )
            return union_by_name([model_df.drop("before", "change"), intercept_df])
        store_effects_df = model_df.filter("branch_id IS NOT NULL").select(
            "branch_id", (F.col("effect") - shift).alias("effect")
        )
    raise RuntimeError(f"the listing model did not settle in {max_sweeps} sweeps")


def predict_listings(model_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Add ``predicted_score``, the log1p of the predicted daily rate, for any store/product pairs."""
    intercept = (
        model_df.filter("branch_id IS NULL AND product_id IS NULL")
        .agg(F.max("effect"))
        .scalar()
    )
    joined_df = series_df
    for key in SERIES_KEY:
        effects_df = model_df.filter(F.col(key).isNotNull()).selectExpr(
            key, f"effect AS {key}_effect"
        )
        joined_df = joined_df.join(effects_df, key, "left")
    rate = (
        F.exp(intercept + or_zero("branch_id_effect") + or_zero("product_id_effect"))
        - _RATE_FLOOR
    )
    return joined_df.select(
        *series_df.columns, F.log1p(at_least_zero(rate)).alias("predicted_score")
    )


def learn_new_listing_demand(database: Database, *, first_day: Day) -> DataFrame:
    """Train on all sales before ``first_day`` and predict demand for series that first appear on or after it.

    The model's error is reported alongside a baseline: the product's mean in other stores over the last five weeks.
    """
    first_day = parse_date(first_day, "first_day")
    age_days = F.datediff(F.lit(first_day), "day")

    def weighted_rate(weight: Column) -> Column:
        mean = F.sum(weight * F.col("sold")) / F.sum(weight)
        return F.when(mean < 0, 0.0).otherwise(mean)

    series_df = materialize(
        daily_metrics_by_series(sale=database["sale"])
        .groupBy(*SERIES_KEY)
        .agg(
            (F.min("day") >= first_day).alias("is_new"),
            weighted_rate(
                F.when(age_days > 0, F.pow(1 + age_days / _DECAY_DAYS, -2))
            ).alias("rate"),
            weighted_rate(F.when(age_days.between(1, _BASELINE_DAYS), 1.0)).alias(
                "recent_rate"
            ),
            weighted_rate(F.when(age_days <= 0, 1.0)).alias("later_rate"),
        )
        .join(database["branch"].select("branch_id"), "branch_id")
        .join(database["product"].select("product_id"), "product_id")
    )
    training_df = series_df.filter("rate IS NOT NULL")
    model_table = database.save("models/new_listing", fit_listing_model(training_df))
    predictions_df = predict_listings(model_table.read(), series_df.filter("is_new"))

    product_means_df = training_df.groupBy("product_id").agg(
        F.avg(F.log1p("recent_rate")).alias("product_mean")
    )
    metrics_df = (
        join_skewed_lookup(predictions_df, product_means_df, ["product_id"], "left")
        .withColumn(
            "baseline",
            F.coalesce(
                "product_mean", training_df.agg(F.avg(F.log1p("recent_rate"))).scalar()
            ),
        )
        .selectExpr(
            "count(*) AS new_series",
            "avg(abs(predicted_score - log1p(later_rate))) AS model_error",
            "avg(abs(baseline - log1p(later_rate))) AS baseline_error",
        )
    )
    report_metrics(database, "new_listing", metrics_df)
    return predictions_df.select(*SERIES_KEY, "predicted_score")
