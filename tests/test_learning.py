"""Tests for the learned models: holdout accuracy, no data leakage, and finite predictions on edge-case data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from shelfcast import Database, Period
from shelfcast.learning.demand import (
    build_demand_examples,
    learn_demand_ceiling,
    learn_sales_forecast,
    predict_demand,
)
from shelfcast.learning.listings import (
    fit_listing_model,
    learn_new_listing_demand,
    predict_listings,
)
from shelfcast.learning.stockout import learn_stockout_risk, build_stockout_examples
from shelfcast.learning.substitution import (
    extract_product_families,
    learn_from_shelf_study,
    learn_substitution,
)
from shelfcast.queries import load_expected_sql, models
from shelfcast.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    append_parquet_files,
    assert_same_rows,
    data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

FIRST_DAY = "2020-02-06"
KEY_COLUMNS = ["sale_plan_date", "branch_id", "product_id"]

PLAN_DAYS_SQL = f"""
    WITH totals AS ({load_expected_sql("day_totals")}),
    history AS (FROM totals WHERE sale_date BETWEEN '2020-01-02' AND '2020-02-05')
    SELECT sale_date AS sale_plan_date, branch_id, product_id, sold::DOUBLE AS actual,
           coalesce(mean, 0) AS weekday_mean, coalesce(highest, 0) AS weekday_max
    FROM (SELECT *, isodow(sale_date) AS dw
          FROM (SELECT DISTINCT branch_id, product_id, DATE '2020-02-06' + unnest(range(7))::INT AS sale_date
                FROM history))
    LEFT JOIN totals USING (sale_date, branch_id, product_id)
    LEFT JOIN (SELECT branch_id, product_id, isodow(sale_date) AS dw, avg(sold) AS mean, max(sold) AS highest
               FROM history GROUP BY ALL) USING (branch_id, product_id, dw)
"""
RISK_CASES_SQL = f"""
    WITH counts AS ({load_expected_sql("snapshots")})
    SELECT remain_date AS risk_date, branch_id, product_id, (counted <= 0)::DOUBLE AS label
    FROM (SELECT remain_date + 1 AS remain_date, branch_id, product_id FROM counts WHERE counted > 0)
    LEFT JOIN counts USING (remain_date, branch_id, product_id)
    WHERE remain_date BETWEEN '2020-02-06' AND '2020-02-12'
"""
NEW_LISTINGS_SQL = f"""
    WITH totals AS (FROM ({load_expected_sql("day_totals")})
                    SEMI JOIN branch USING (branch_id) SEMI JOIN product USING (product_id)),
    known AS (SELECT branch_id, product_id, ln(1 + greatest(avg(sold), 0)) AS score FROM totals
              WHERE sale_date BETWEEN '2020-01-02' AND '2020-02-05' GROUP BY ALL)
    SELECT *, coalesce((SELECT avg(score) FROM known WHERE known.product_id = listed.product_id),
                       (SELECT avg(score) FROM known)) AS baseline
    FROM (SELECT branch_id, product_id, ln(1 + greatest(avg(sold), 0)) AS actual FROM totals
          GROUP BY ALL HAVING min(sale_date) >= '2020-02-06') listed
"""


def join_with_expected(result, input_dir: str, sql: str):
    """Join ``result`` with the ground truth from ``sql``, asserting that their keys match one-to-one."""
    predicted = result.toArrow().to_pandas()
    expected = connect_duckdb(input_dir).sql(sql).to_arrow_table().to_pandas()
    joined = predicted.merge(expected, validate="one_to_one")
    assert len(joined) == len(predicted) == len(expected)
    return joined


def quality(database: Database, name: str):
    return database.spark.read.parquet(database.path_of(f"quality/{name}")).first()


@pytest.fixture
def chain(spark):
    return Database.trial(spark, data_dir("sf0.01"))


def test_saved_demand_model_outperforms_weekday_means(chain):
    forecast = learn_sales_forecast(chain, first_plan_day=FIRST_DAY)
    holdout = join_with_expected(forecast, chain.source.path, PLAN_DAYS_SQL).dropna()
    errors = [
        (holdout[name] - holdout.actual).abs().sum()
        for name in ("forecast", "weekday_mean")
    ]
    assert errors[0] <= 0.96 * errors[1]
    assert quality(chain, "sales_forecast") == pytest.approx((len(holdout), *errors))

    saved_model = LinearRegressionModel.load(chain.path_of("models/sales_forecast"))
    past_sales = chain["sale"].where(f"sale_date < '{FIRST_DAY}'")
    predictions = predict_demand(
        saved_model,
        build_demand_examples(past_sales, FIRST_DAY).where("weeks_back = 0"),
    )
    assert_same_rows(
        collect_sorted_rows(predictions.select(*KEY_COLUMNS, "forecast")),
        collect_sorted_rows(forecast),
    )


def test_demand_examples_do_not_leak_plan_week_sales(spark, awkward_dir):
    sale = Database(spark, awkward_dir)["sale"]
    past_sales = sale.where(f"sale_date < '{FIRST_DAY}'")
    assert_same_rows(
        collect_sorted_rows(build_demand_examples(sale, FIRST_DAY)),
        collect_sorted_rows(build_demand_examples(past_sales, FIRST_DAY)),
    )


def test_outlier_does_not_distort_features_of_other_products_in_store(spark):
    days = Period.before(FIRST_DAY, 35).dates()
    sale = [(day, None, 1, product, 10) for day in days for product in range(20)] + [
        (days[-3], None, 1, 0, 10**9)
    ]
    other_products = build_demand_examples(
        create_df(spark, "sale", sale), FIRST_DAY
    ).where("weeks_back = 0 AND product_id > 0")
    assert np.allclose(
        collect_sorted_rows(
            other_products.select("typical", "recent", "cautious", "own_weekday")
        ),
        10,
        rtol=0.15,
    )


def test_demand_ceiling_has_ninety_percent_coverage(chain):
    holdout = join_with_expected(
        learn_demand_ceiling(chain, first_plan_day=FIRST_DAY),
        chain.source.path,
        PLAN_DAYS_SQL,
    ).dropna()
    residuals = [
        holdout.actual - holdout[name] for name in ("upper_units", "weekday_max")
    ]
    pinball_losses = [
        np.maximum(0.9 * residual, -0.1 * residual).sum() for residual in residuals
    ]
    coverage = (residuals[0] <= 0).mean()
    assert 0.87 <= coverage <= 0.93 and pinball_losses[0] <= 0.9 * pinball_losses[1]
    assert quality(chain, "demand_ceiling") == pytest.approx(
        (len(holdout), coverage, *pinball_losses)
    )


def test_stockout_risk_has_high_auc_and_is_calibrated(chain):
    holdout = join_with_expected(
        learn_stockout_risk(chain, first_day=FIRST_DAY),
        chain.source.path,
        RISK_CASES_SQL,
    ).dropna()
    positive_scores, negative_scores = (
        holdout.risk[holdout.label == label].to_numpy() for label in (1, 0)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc >= 0.8 and 0.7 <= holdout.risk.mean() / holdout.label.mean() <= 1.4
    assert quality(chain, "stockout_risk").area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_stockout_features_do_not_leak_future_data(spark, awkward_dir):
    database = Database(spark, awkward_dir)
    as_of_date = "2020-02-08"
    as_of_filters = {
        "remain": f"remain_date < '{as_of_date}'",
        "sale": f"sale_date < '{as_of_date}'",
        "stored_sales_plan": f"sale_plan_date <= '{as_of_date}'",
        "stored_load_plan": f"load_plan_date <= '{as_of_date}'",
    }

    def collect_features(tables) -> list[tuple]:
        examples = build_stockout_examples(
            *tables, database["product"], database["box_type"], Period.week(FIRST_DAY)
        )
        return collect_sorted_rows(
            examples.where(f"risk_date = '{as_of_date}'").drop("label")
        )

    full_data_features = collect_features(database[name] for name in as_of_filters)
    assert full_data_features and full_data_features == collect_features(
        database[name].where(condition) for name, condition in as_of_filters.items()
    )


def test_new_listing_model_outperforms_product_mean(spark):
    database = Database.trial(spark, data_dir("sf0.1"))
    listings = join_with_expected(
        learn_new_listing_demand(database, first_day=FIRST_DAY),
        database.source.path,
        NEW_LISTINGS_SQL,
    )
    errors = [
        (listings[name] - listings.actual).abs().mean()
        for name in ("predicted_score", "baseline")
    ]
    assert errors[0] <= 0.95 * errors[1]
    assert quality(database, "new_listing") == pytest.approx((len(listings), *errors))


@pytest.mark.parametrize(
    "query",
    [
        models.learned_sales_forecast,
        models.learned_demand_ceiling,
        models.learned_new_listing_demand,
    ],
)
def test_oldest_of_twenty_training_weeks_affects_predictions(spark, tmp_path, query):
    days = Period.before(FIRST_DAY, 140).dates()
    totals = []
    for oldest_week_units in (5, 40):
        sale = [
            (day, None, 1, 1, oldest_week_units if day < days[7] else 10 + day.day % 5)
            for day in days
        ]
        tables = {
            "sale": [*sale, (FIRST_DAY, None, 2, 1, 1)],
            "branch": [(1, ""), (2, "")],
            "product": [(1, "", 1)],
        }
        totals.append(
            sum(
                row[-1]
                for row in query(
                    spark,
                    append_parquet_files(tmp_path / str(oldest_week_units), **tables),
                ).collect()
            )
        )
    assert totals[0] != pytest.approx(totals[1], rel=1e-5)


def test_listing_model_fit_raises_when_not_converged(spark):
    rates = create_df(
        spark,
        "branch_id BIGINT, product_id BIGINT, rate DOUBLE",
        [(1, 1, 1.0), (2, 1, 90.0)],
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_listing_model(rates, max_sweeps=1)


def test_listing_model_scores_unseen_stores_and_products(spark):
    rates = [
        (store, product, (store + 1.0) * (product + 1))
        for store in range(8)
        for product in range(60)
    ]
    held_out = rates.pop()
    model = fit_listing_model(
        create_df(spark, "branch_id BIGINT, product_id BIGINT, rate DOUBLE", rates)
    )
    listings = create_df(
        spark,
        "branch_id BIGINT, product_id BIGINT",
        [held_out[:2], (7, -1), (-1, 59), (-1, -1)],
    )
    scores = {
        row[:2]: row[2]
        for row in collect_sorted_rows(predict_listings(model, listings))
    }
    assert scores[7, 59] == pytest.approx(np.log1p(held_out[2]), abs=0.1)
    assert 0 < scores[-1, -1] < min(scores[7, -1], scores[-1, 59])


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (models.learned_sales_forecast, PLAN_DAYS_SQL),
        (models.learned_demand_ceiling, PLAN_DAYS_SQL),
        (models.learned_stockout_risk, RISK_CASES_SQL),
        (models.learned_new_listing_demand, NEW_LISTINGS_SQL),
    ],
    ids=["forecast", "ceiling", "stockout", "listing"],
)
def test_edge_case_or_sparse_data_gives_finite_prediction_per_key(
    spark, awkward_dir, database_with, query, keys
):
    sparse_tables = dict.fromkeys(INPUT_SCHEMAS, []) | {
        "sale": [("2020-02-05", 3, 1, 2, 4), ("2020-02-07", 5, 1, 3, 4)],
        "remain": [("2020-02-05", 1, 2, 4)],
        "branch": [(1, None)],
        "product": [(3, None, None)],
    }
    for input_dir in (awkward_dir, database_with(**sparse_tables).source.path):
        result = query(spark, input_dir)
        predictions = join_with_expected(result, input_dir, keys)[result.columns[-1]]
        assert (
            len(predictions)
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )


def test_extracts_families_from_product_names(spark):
    names = [
        "Hüwex oat drink 450",
        " BAJOR  Oat Drink, 900 ",
        "Хемпиг морс 700",
        "Salt 1",
        "",
        None,
    ]
    product = create_df(
        spark,
        "product",
        [(product_id, name, 1) for product_id, name in enumerate(names)],
    )
    assert [
        row[1] for row in collect_sorted_rows(extract_product_families(product))
    ] == ["oat drink"] * 2 + ["морс"] + [None] * 3


def test_recovers_known_substitution_rates_and_true_demand(spark, database_with):
    """60% of product 0's unmet demand moves to the other oat drinks; none of product 3's (soup) is substituted."""
    rng = np.random.default_rng(0)
    sale = []
    remain = []
    true_demand = {}
    for store in range(30):
        for day in (date(2020, 1, 2) + timedelta(offset) for offset in range(56)):
            demand = rng.poisson([30, 20, 10, 30, 20])
            sold = demand.copy()
            is_sold_out = (rng.random(5) < 0.1) & [True, False, False, True, False]
            sold[is_sold_out] //= 5
            sold[1:3] += rng.multinomial(demand[0] - sold[0], [0.4, 0.2, 0.4])[:2]
            for product in range(5):
                sale.append((day, None, store, product, int(sold[product])))
                remain.append((day, store, product, 0 if is_sold_out[product] else 9))
                true_demand[day, store, product] = demand[product]
    names = [
        "Aa oat drink 1",
        "Bb oat drink 2",
        "Cc oat drink 3",
        "Aa pea soup 1",
        "Bb pea soup 2",
    ]
    database = database_with(
        sale=sale,
        remain=remain,
        product=[(product_id, name, 1) for product_id, name in enumerate(names)],
    )

    cleaned = learn_substitution(database).read().toArrow().to_pandas()
    rates = spark.read.parquet(database.path_of("models/substitution")).select(
        "product_id", "substitution_rate"
    )
    assert dict(collect_sorted_rows(rates)) == pytest.approx({0: 0.6, 3: 0}, abs=0.06)
    expected_demand = [
        true_demand[key]
        for key in cleaned.iloc[:, :3].itertuples(index=False, name=None)
    ]
    assert ((cleaned.demand_units - expected_demand) ** 2).sum() < 0.1 * (
        (cleaned.sale_count - expected_demand) ** 2
    ).sum()
    assert cleaned.gained_units.sum() == pytest.approx(
        cleaned.moved_units.sum(), rel=0.01
    )


def test_cleaning_preserves_total_sales_on_edge_case_data(spark, awkward_dir):
    cleaned = models.product_substitution_effects(spark, awkward_dir).toPandas()
    assert (
        cleaned.sale_count.sum()
        == connect_duckdb(awkward_dir)
        .sql("SELECT sum(sale_count) FROM sale")
        .fetchall()[0][0]
    )
    null_sales_sql = "SELECT sale_date, branch_id, product_id FROM sale GROUP BY ALL HAVING count(sale_count) = 0"
    null_sales = cleaned[cleaned.sale_count.isna()]
    non_null_sales = cleaned[cleaned.sale_count.notna()]
    assert (
        len(null_sales)
        == len(connect_duckdb(awkward_dir).sql(null_sales_sql).fetchall())
        > 0
    )
    assert null_sales.loc[:, "lost_units":].isna().all(axis=None)
    assert (
        non_null_sales.notna().all(axis=None)
        and cleaned.substitution_rate.between(0, 1).all()
    )
    assert (non_null_sales.lost_units[~non_null_sales.is_sold_out] == 0).all()


def test_baseline_ignores_null_sales_and_unrelated_products(database_with):
    """Products 1 and 2 have no family, and product 2 is always sold out."""
    days = ["2020-01-02", "2020-01-09", "2020-01-16", "2020-01-23"]
    database = database_with(
        sale=[
            (day, 4, 1, 1, sold)
            for day, sold in zip(days, (10, None, 10, 4), strict=True)
        ],
        remain=[
            (day, 1, product, int(product == 1 and day != days[-1]))
            for day in days
            for product in (1, 2)
        ],
        product_family=[(1, None)],
    )
    cleaned = (
        learn_substitution(database)
        .read()
        .where("product_id = 1")
        .select("sale_date", "demand_units")
    )
    assert collect_sorted_rows(cleaned) == list(
        zip(days, (10, None, 10, 10), strict=True)
    )


def test_shelf_study_detects_substitution_in_some_families_and_deduplicates_reports(
    chain,
):
    totals = (
        learn_from_shelf_study(chain)
        .read()
        .selectExpr("sum(sale_count)", "sum(moved_units) / sum(lost_units)")
    )
    distinct_reports_sql = (
        "SELECT DISTINCT shelf_date, branch_id, product_id, sale_count FROM shelf_day"
    )
    sold, substituted_share = totals.first()
    assert [(sold,)] == connect_duckdb(chain.source.path).sql(
        f"SELECT sum(sale_count) FROM ({distinct_reports_sql})"
    ).fetchall()
    rates = (
        chain.spark.read.parquet(chain.path_of("models/shelf_substitution"))
        .toPandas()
        .substitution_rate
    )
    assert 0.05 < substituted_share < 0.9 and rates.min() == 0 and rates.max() > 0.4
