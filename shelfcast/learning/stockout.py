"""Predict the probability that a product in stock in the morning is sold out by the end of the day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import Day, Period, validate_integer
from shelfcast.functions.arithmetic import at_least_zero, or_zero
from shelfcast.learning.storage import report_metrics, save_model
from shelfcast.operators.packaging import IS_SHIPPABLE, with_box_size
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    series_day_window,
    filter_nonempty_shipments,
)
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize

_RECENT_DAYS = 14
_LOOKBACK_DAYS = 28

# Stock cover is clipped to limit the effect of outliers, such as a barcode scanned into the count field.
_FEATURES = {
    "cover": "least(ln((stock + delivery + 0.5) / (expected + 0.5)), 3)",
    "thin_cover": "greatest(least(ln((stock + delivery + 0.5) / (expected + 0.5)), 0.7), -1)",
    "cover_if_delivery_fails": "greatest(least(ln((stock + 0.5) / (expected + 0.5)), 1), -1)",
    "cover_at_recent_pace": "greatest(least(ln((stock + delivery + 0.5) / (last_sold + 0.5)), 2), -1)",
    "volume": "least(ln(1 + expected), 7)",
    "delivery_due": "double(delivery > 0)",
    "track_record": "ln((times_out + 0.3) / (times_counted + 10))",
}


def build_stockout_examples(
    remain: DataFrame,
    sale: DataFrame,
    sales_plan: DataFrame,
    load_plan: DataFrame,
    product: DataFrame,
    box_type: DataFrame,
    period: Period,
) -> DataFrame:
    """Build one example per series and ``risk_date`` in ``period`` that follows a positive stock count.

    Features use stock counts and sales through the previous day, plus the plans for ``risk_date`` itself.
    ``label`` is 1 if that day ended in a stockout, 0 if it did not, and null if no stock count was recorded.
    """

    def with_lookback(day_count: int) -> Period:
        return Period(
            period.first_day - timedelta(day_count), period.day_count + day_count
        )

    daily_metrics = aggregate_daily_metrics(
        remain=remain.filter(with_lookback(_LOOKBACK_DAYS).holds("remain_date")),
        sale=sale.filter(with_lookback(_RECENT_DAYS).holds("sale_date")),
        sales_plan=sales_plan.filter(period.holds("sale_plan_date")),
        load_plan=filter_nonempty_shipments(load_plan).filter(
            period.holds("load_plan_date")
        ),
    )
    history_window = series_day_window()
    recent_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - _RECENT_DAYS, 0)
    )
    next_row = F.lead(F.struct("day", "counted", "planned", "boxes")).over(
        history_window
    )
    closing_stock = daily_metrics.select(
        F.date_add("day", 1).alias("risk_date"),
        *SERIES_KEY,
        F.col("counted").cast("double").alias("stock"),
        "sold",
        at_least_zero(F.avg("sold").over(recent_window)).alias("pace"),
        F.count_if(F.col("counted") <= 0)
        .over(history_window)
        .cast("double")
        .alias("times_out"),
        F.count("counted").over(history_window).alias("times_counted"),
        F.when(next_row["day"] == F.date_add("day", 1), next_row).alias("today"),
    ).filter((F.col("stock") > 0) & period.holds("risk_date"))
    return (
        with_box_size(closing_stock, product, box_type)
        .withColumns(
            {
                "delivery": or_zero(
                    F.expr(
                        f"if({IS_SHIPPABLE}, double(today.boxes) * count_of_units, 0)"
                    )
                ),
                "expected": (
                    F.col("pace") + at_least_zero(F.coalesce("today.planned", "pace"))
                )
                / 2,
                "last_sold": at_least_zero(F.coalesce("sold", "pace")),
            }
        )
        .selectExpr(
            "risk_date",
            *SERIES_KEY,
            *(f"double({formula}) AS {name}" for name, formula in _FEATURES.items()),
            "double(today.counted <= 0) AS label",
        )
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*_FEATURES)))


def fit_stockout_model(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on the labelled examples. This takes a few passes over the data."""
    training = examples.filter("label IS NOT NULL").select(*_FEATURES, "label")
    # One pseudo-observation per feature and label keeps the fit well defined when there are no stockouts.
    prior = examples.sparkSession.range(
        2 * len(_FEATURES) + 2, numPartitions=1
    ).selectExpr(
        *(
            f"double(id div 2 = {index}) AS {name}"
            for index, name in enumerate(_FEATURES)
        ),
        "double(id % 2) AS label",
        "0.1D AS weight",
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="risk",
        regParam=1e-4,
        tol=1e-2,
    )
    return regression.fit(
        _with_features(training.withColumn("weight", F.lit(1.0)).unionByName(prior))
    )


def evaluate_stockout_risk(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted risk and observed stockout rate over the labelled examples.

    Risks are grouped into about 1,000 bins, narrower near 0, which bounds the size of the ROC curve for any input.
    """
    bins = (
        predictions.filter("label IS NOT NULL")
        .groupBy(F.round(F.sqrt("risk"), 3).alias("step"))
        .agg(
            F.sum("label").alias("out"),
            F.sum(1 - F.col("label")).alias("fine"),
            F.sum("risk").alias("risk"),
        )
    )
    return bins.withColumn(
        "fine_below", F.sum("fine").over(Window.orderBy("step")) - F.col("fine") / 2
    ).selectExpr(
        "bigint(sum(out + fine)) AS labelled_cases",
        "try_divide(sum(out * fine_below), sum(out) * sum(fine)) AS area_under_roc",
        "sum(risk) / sum(out + fine) AS mean_risk",
        "sum(out) / sum(out + fine) AS share_sold_out",
    )


def learn_stockout_risk(
    database: Database, *, first_day: Day, day_count: int = 7, training_days: int = 28
) -> DataFrame:
    """Train on the ``training_days`` before ``first_day``, then score ``day_count`` days with the saved model."""
    scoring_period = Period(first_day, day_count)
    training_period = Period.before(
        scoring_period.first_day,
        validate_integer(training_days, "training_days", at_least=1),
    )
    table_names = (
        "remain",
        "sale",
        "stored_sales_plan",
        "stored_load_plan",
        "product",
        "box_type",
    )
    full_period = Period(training_period.first_day, training_days + day_count)
    examples = materialize(
        build_stockout_examples(*(database[name] for name in table_names), full_period)
    )
    model = save_model(
        database,
        "stockout_risk",
        fit_stockout_model(examples.filter(training_period.holds("risk_date"))),
    )
    predictions = model.transform(
        _with_features(examples.filter(scoring_period.holds("risk_date")))
    )
    report_metrics(database, "stockout_risk", evaluate_stockout_risk(predictions))
    return predictions.select("risk_date", *SERIES_KEY, "risk")
