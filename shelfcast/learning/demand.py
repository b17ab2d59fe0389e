"""Chain-wide demand model, with a quantile upper bound for safety stock.

A forecast based on five same-weekday observations is noisy. A series' level is better estimated from
all its recent days, and its weekday seasonality from all sales in its store. A linear model learns to
blend these estimates by training on all past weeks, with recent weeks weighted most heavily.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, Day, Period
from shelfcast.functions.arithmetic import at_least_zero, div, or_zero, safe_divide
from shelfcast.functions.dates import build_weekday_array, weekday
from shelfcast.learning.storage import report_metrics, save_model
from shelfcast.operators.forecast import planning_week
from shelfcast.operators.series import SERIES_KEY, aggregate_daily_metrics
from shelfcast.operators.skew import disable_broadcast
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize

HISTORY_WEEKS = 5

# Each feature is a standalone forecast.
_FEATURES = {
    # The median of the last four weeks is robust to a one-week promotion.
    "typical": "typical_level * weekday_index",
    # Exponential decay with a one-week half-life tracks upward and downward trends.
    "recent": "recent_level * weekday_index",
    # Use the lower level, because sales spikes revert faster than dips.
    "cautious": "least(typical_level, recent_level) * weekday_index",
    "own_weekday": "(units + level * weekday_index) / (days + 1)",
}
# Pseudo-count, in units, that shrinks the weekday index of low-volume stores toward 1.
_WEEKDAY_INDEX_PRIOR = 50


def _aggregate_weekly_sales(sale_df: DataFrame, first_day: date) -> DataFrame:
    """Compute the seven daily ``totals`` and their mean per series and week. ``age`` is 1 for the latest week."""
    age_weeks = div(F.datediff(F.lit(first_day), "sale_date") + 6, F.lit(7)).cast("int")
    return (
        sale_df.filter(F.col("sale_date") < first_day)
        .filter("sale_count IS NOT NULL")
        .withColumn("dw", weekday("sale_date"))
        .groupBy(*SERIES_KEY, age_weeks.alias("age"))
        .agg(
            build_weekday_array("sum(if(dw = {dw}, sale_count, NULL))").alias("totals"),
            F.sum("sale_count").alias("sold"),
        )
        .withColumn(
            "week_mean", F.expr("greatest(sold / size(array_compact(totals)), 0D)")
        )
    )


def _summarize_history(weekly_df: DataFrame) -> DataFrame:
    """Return the ``actual`` totals and statistics of the preceding weeks per series and ``weeks_back``."""
    lagged_total = "if(lag > 0, element_at(totals, {dw}), NULL)"
    week_means = ", ".join(
        f"max(if(lag = {lag}, week_mean, NULL))" for lag in range(1, HISTORY_WEEKS + 1)
    )
    return (
        weekly_df.repartition(*SERIES_KEY)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_WEEKS))))
        .withColumn("weeks_back", F.col("age") - F.col("lag"))
        .filter("weeks_back >= 0")
        .groupBy(*SERIES_KEY, "weeks_back")
        .agg(
            build_weekday_array(f"sum({lagged_total})").alias("units"),
            build_weekday_array(f"count({lagged_total})").alias("days"),
            build_weekday_array(f"max({lagged_total})").alias("highest"),
            build_weekday_array(
                "max(if(lag = 0, element_at(totals, {dw}), NULL))"
            ).alias("actual"),
            F.expr(
                f"sort_array(slice(array_compact(array({week_means})), 1, 4)) AS means"
            ),
            F.expr("avg(if(lag > 0, week_mean, NULL)) AS level"),
            F.expr("sum(if(lag > 0, week_mean * pow(0.5, lag), NULL)) AS faded_sales"),
            F.expr("sum(if(lag > 0, pow(0.5, lag), NULL)) AS faded_weeks"),
        )
        .filter("level IS NOT NULL")
        .withColumn(
            "typical_level",
            F.expr("(means[(size(means) - 1) div 2] + means[size(means) div 2]) / 2"),
        )
    )


def build_demand_examples(sale_df: DataFrame, first_plan_day: Day) -> DataFrame:
    """Build one example per series and day for the plan week and every earlier week.

    ``weeks_back`` is 0 for the plan week. A row's features, and the ``weekday_mean`` and ``weekday_max``
    baselines, use only the five weeks before its own week. ``actual`` is the daily total, if known;
    sales on or after ``first_plan_day`` are never read.
    """
    first_day = Period.week(first_plan_day).first_day
    history_df = _summarize_history(_aggregate_weekly_sales(sale_df, first_day))
    week_start = F.date_sub(F.lit(first_day), F.col("weeks_back") * 7)
    # Cap the means relative to the median so that a single outlier cannot distort its series or its store.
    capped_columns = {
        "level": F.expr("least(level, 2 * typical_level + 3)"),
        "recent_level": F.expr(
            "least(faded_sales / faded_weeks, 2 * typical_level + 3)"
        ),
        "units": F.expr("least(greatest(units, 0), days * (4 * typical_level + 3))"),
    }
    window = "OVER (PARTITION BY branch_id, weeks_back, dw)"
    index_sql = f"(sum(units) {window} + {_WEEKDAY_INDEX_PRIOR}) / (sum(days * level) {window} + {_WEEKDAY_INDEX_PRIOR})"
    return (
        planning_week(history_df.repartition("branch_id", "weeks_back"), week_start)
        .withColumns(
            {
                name: F.element_at(name, F.col("dw"))
                for name in ("units", "days", "highest", "actual")
            }
        )
        .withColumn("weekday_mean", or_zero(safe_divide("units", "days")))
        .withColumns(capped_columns)
        .withColumn("weekday_index", F.expr(index_sql))
        .selectExpr(
            "weeks_back",
            "sale_plan_date",
            *SERIES_KEY,
            *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
            "weekday_mean",
            "coalesce(highest, 0) AS weekday_max",
            "actual",
        )
    )


def _recency_weight() -> Column:
    """Return the sample weight of a past week: 1 for the latest, decaying with age but never reaching 0."""
    return 1 / F.col("weeks_back")


def _with_features(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector(F.array(*_FEATURES)))


def fit_demand_model(examples_df: DataFrame) -> LinearRegressionModel:
    """Fit the model by weighted least squares, in one pass over the examples with a non-null ``actual``."""
    level = F.greatest(*_FEATURES)
    training_df = examples_df.filter("actual IS NOT NULL").select(
        *_FEATURES,
        # Clip the label: data-entry errors and promotions are unpredictable and should not bias the fit.
        F.least(at_least_zero("actual"), level * 1.5 + F.sqrt(level) * 3 + 1).alias(
            "label"
        ),
        # Inverse-variance weighting, since a count's variance grows with its level.
        (_recency_weight() / (1 + level + level * level / 100)).alias("weight"),
    )
    # Weak prior: one pseudo-observation per feature, so the model falls back to `typical` with little or no history.
    prior_df = examples_df.sparkSession.range(
        len(_FEATURES), numPartitions=1
    ).selectExpr(
        *(f"double(id = {index}) AS {name}" for index, name in enumerate(_FEATURES)),
        "double(id = 0) AS label",
        "10D AS weight",
    )
    regression = LinearRegression(
        fitIntercept=False, solver="normal", weightCol="weight"
    )
    return regression.fit(_with_features(training_df.unionByName(prior_df)))


def predict_demand(model: LinearRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Add the predicted daily total as ``forecast``."""
    predictions_df = model.transform(_with_features(examples_df))
    return predictions_df.withColumn("forecast", at_least_zero("prediction")).drop(
        "features", "prediction"
    )


def _error_scale() -> Column:
    """Return the error scale, which grows with the forecast faster than Poisson noise but sublinearly."""
    return F.pow(F.col("forecast") + 0.25, 0.75)


def _forecast_band() -> Column:
    """Bucket forecasts into log-scale bands about a factor of three wide; everything above roughly 60 is band 4."""
    return F.least(F.floor(F.log2(F.col("forecast") + 1) / 1.5), F.lit(4))


def fit_error_quantiles(predictions_df: DataFrame, quantile: float) -> DataFrame:
    """Compute the ``quantile`` of past errors, normalized by the error scale, for each forecast ``band``.

    Errors are clipped and rounded first, so the exact percentile only needs a small histogram.
    """
    error = F.round(
        F.greatest(
            F.least((F.col("actual") - F.col("forecast")) / _error_scale(), F.lit(20)),
            F.lit(-20),
        ),
        2,
    )
    return (
        predictions_df.filter("actual IS NOT NULL")
        .groupBy(_forecast_band().alias("band"), error.alias("error"))
        .agg(F.sum(F.ceil(_recency_weight() * 100)).alias("weight"))
        .groupBy("band")
        .agg(F.percentile("error", quantile, F.col("weight")).alias("headroom"))
    )


def predict_upper_bound(headroom_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Add ``upper_units``. For bands with no past errors, headroom defaults to one unit of the error scale."""
    upper_bound = (
        F.col("forecast") + F.coalesce("headroom", F.lit(1.0)) * _error_scale()
    )
    # Safe to broadcast: one row per band, so at most five.
    banded_df = predictions_df.withColumn("band", _forecast_band()).join(
        F.broadcast(headroom_df), "band", "left"
    )
    return banded_df.withColumn("upper_units", at_least_zero(upper_bound)).drop(
        "band", "headroom"
    )


def _join_actuals(
    predictions_df: DataFrame, sale_df: DataFrame, week: Period
) -> DataFrame:
    """Inner-join the plan week's predictions to the ``actual`` daily totals available so far."""
    week_sales_df = sale_df.filter(week.holds("sale_date")).filter(
        "sale_count IS NOT NULL"
    )
    actuals_df = aggregate_daily_metrics(sale=week_sales_df).toDF(
        *SERIES_KEY, "sale_plan_date", "actual"
    )
    return predictions_df.drop("actual").join(
        disable_broadcast(actuals_df), [*SERIES_KEY, "sale_plan_date"]
    )


def learn_sales_forecast(database: Database, *, first_plan_day: Day) -> DataFrame:
    """Train and save the demand model, then forecast the plan week with the saved model.

    Where actual sales are available, the model's error is reported alongside a weekday-mean baseline.
    """
    week = Period.week(first_plan_day)
    sale_df = database["sale"]
    examples_df = materialize(build_demand_examples(sale_df, week.first_day))
    model = save_model(database, "sales_forecast", fit_demand_model(examples_df))
    forecast_df = predict_demand(model, examples_df.filter("weeks_back = 0"))
    metrics_df = _join_actuals(forecast_df, sale_df, week).selectExpr(
        "count(*) AS scored_days",
        "sum(abs(forecast - actual)) AS model_error",
        "sum(abs(weekday_mean - actual)) AS baseline_error",
    )
    report_metrics(database, "sales_forecast", metrics_df)
    return forecast_df.select("sale_plan_date", *SERIES_KEY, "forecast")


def learn_demand_ceiling(
    database: Database, *, first_plan_day: Day, quantile: float = 0.9
) -> DataFrame:
    """Forecast an upper bound on each series' daily sales at the given ``quantile``.

    Where actual sales are available, coverage and pinball loss are reported alongside the loss
    of a baseline that uses the recent maximum for the same weekday.
    """
    if not 0 < quantile < 1:
        raise BadArgument(f"quantile must lie between 0 and 1, not {quantile}")
    week = Period.week(first_plan_day)
    sale_df = database["sale"]
    examples_df = materialize(build_demand_examples(sale_df, week.first_day))
    predictions_df = predict_demand(
        save_model(database, "demand_ceiling", fit_demand_model(examples_df)),
        examples_df,
    )
    headroom_table = database.save(
        "models/demand_ceiling_headroom", fit_error_quantiles(predictions_df, quantile)
    )
    upper_bound_df = predict_upper_bound(
        headroom_table.read(), predictions_df.filter("weeks_back = 0")
    )

    def pinball_loss(prediction_column: str) -> Column:
        residual = F.col("actual") - F.col(prediction_column)
        return F.sum(F.greatest(residual * quantile, residual * (quantile - 1)))

    metrics_df = _join_actuals(upper_bound_df, sale_df, week).agg(
        F.count("*").alias("scored_days"),
        F.expr("avg(double(actual <= upper_units)) AS share_covered"),
        pinball_loss("upper_units").alias("model_loss"),
        pinball_loss("weekday_max").alias("baseline_loss"),
    )
    report_metrics(database, "demand_ceiling", metrics_df)
    return upper_bound_df.select("sale_plan_date", *SERIES_KEY, "upper_units")
