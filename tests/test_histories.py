"""Tests for per-family substitution rates against known synthetic rates and a weekday-mean baseline."""

from datetime import date, timedelta

import numpy as np
import pytest

from shelfcast.learning.histories import clean_histories
from shelfcast.learning.substitution import learn_from_shelf_study
from shelfcast.queries.models import learned_substitution_effects
from tests.support import data_dir, connect_duckdb, collect_sorted_rows

# Daily rows per source with a baseline: mean sales on the same weekday, over days when neither
# the product nor any other product in its family was sold out.
RECORDED_DAYS_SQL = """
    WITH days AS (
        SELECT 'shelf_day' AS source, shelf_date AS sale_date, branch_id, product_id,
               min(sale_count) AS sold, min(remain_count) <= 0 AS is_out
        FROM shelf_day GROUP BY ALL
        UNION ALL
        SELECT 'sale', sale_date, branch_id, product_id, sum(sale_count), min(remain_count) <= 0
        FROM (FROM sale UNION ALL BY NAME SELECT * RENAME remain_date AS sale_date FROM remain) GROUP BY ALL),
    exposure AS (
        SELECT * REPLACE (coalesce(sold, 0) AS sold),
               family_id IS NOT NULL AND count(*) FILTER (is_out) OVER relatives > 0 AS is_exposed
        FROM days LEFT JOIN (FROM product_family SEMI JOIN product USING (product_id)) USING (product_id)
        WHERE is_out OR sold IS NOT NULL
        WINDOW relatives AS (PARTITION BY source, sale_date, branch_id, family_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    SELECT *, avg(sold) FILTER (NOT is_out AND NOT is_exposed)
              OVER (PARTITION BY source, branch_id, product_id, isodow(sale_date)) AS usual
    FROM exposure
"""


def generate_substitution_history(
    rates: list[float], first_day: date, seed: int
) -> list[tuple]:
    """Generate (date, store, product, sold, stock, demand) rows for one three-product family per substitution rate."""
    rng, rows = np.random.default_rng(seed), []
    for store, offset, family in np.ndindex(60, 28, len(rates)):
        demand, is_sold_out = rng.poisson([40, 30, 20]), rng.random(3) < 0.08
        sold = np.where(is_sold_out, demand // 5, demand)
        if not is_sold_out.all():
            weights = ~is_sold_out * [40, 30, 20]
            sold += rng.multinomial(
                rng.binomial((demand - sold).sum(), rates[family]),
                weights / weights.sum(),
            )
        day = first_day + timedelta(offset)
        rows += [
            (
                day,
                store,
                3 * family + i,
                int(sold[i]),
                0 if is_sold_out[i] else 9,
                demand[i],
            )
            for i in range(3)
        ]
    return rows


def test_recovers_known_substitution_rates_independently_per_source(
    spark, database_with
):
    study_rates = [0.8, 0.0, 0.3]
    sale_rates = [0.1, 0.6, 0.3]
    study_rows = generate_substitution_history(study_rates, date(2019, 9, 5), 0)
    sale_rows = generate_substitution_history(sale_rates, date(2019, 9, 5), 1)
    database = database_with(
        shelf_day=[row[:-1] for row in study_rows + study_rows[::50]],
        sale=[
            (day, None, store, product, sold)
            for day, store, product, sold, *_ in sale_rows
        ],
        remain=[
            (day, store, product, stock)
            for day, store, product, _, stock, _ in sale_rows
        ],
        product=[(product, None, None) for product in range(9)],
        product_family=[(product, product // 3) for product in range(9)],
    )
    cleaned = clean_histories(database).read()
    rates = (
        spark.read.parquet(database.path_of("models/family_substitution"))
        .orderBy("source", "family_id")
        .toPandas()
    )
    assert rates.substitution_rate.tolist() == pytest.approx(
        sale_rates + study_rates, abs=0.06
    )
    assert rates.standard_error.between(0.005, 0.04).all()
    cleaned_means = collect_sorted_rows(
        cleaned.groupBy("source", "product_id").avg("clean_units")
    )
    expected_means = [
        np.mean([row[-1] for row in rows[product::9]])
        for rows in (sale_rows, study_rows)
        for product in range(9)
    ]
    assert [row[2] for row in cleaned_means] == pytest.approx(expected_means, abs=0.3)

    learn_from_shelf_study(database)
    product_rates_df = spark.read.parquet(database.path_of("models/shelf_substitution"))
    estimated_rates = dict(
        collect_sorted_rows(product_rates_df.select("product_id", "substitution_rate"))
    )
    assert estimated_rates == pytest.approx(
        {product: study_rates[product // 3] for product in range(9)}, abs=0.12
    )


@pytest.mark.parametrize("given", ["typical", "awkward"])
def test_cleaning_adjusts_only_sold_out_and_exposed_days_and_matches_weekday_means(
    spark, awkward_dir, given
):
    input_dir = awkward_dir if given == "awkward" else data_dir("sf0.1")
    conn = connect_duckdb(input_dir)
    conn.register("result", learned_substitution_effects(spark, input_dir).toArrow())
    conn.execute(
        f"CREATE TABLE days AS FROM result NATURAL FULL JOIN ({RECORDED_DAYS_SQL})"
    )
    violations_sql = """
        FROM days WHERE (sold_units = sold AND isfinite(lost_units) AND isfinite(gained_units)
                         AND (lost_units = 0 OR lost_units > 0 AND is_out)
                         AND (gained_units = 0 OR gained_units > 0 AND is_exposed)
                         AND clean_units = sold_units + lost_units - gained_units) IS NOT TRUE
    """
    assert conn.sql(violations_sql).fetchall() == []
    assert len(conn.sql("FROM result")) == len(conn.sql(RECORDED_DAYS_SQL)) > 0

    metrics = conn.sql("""
        SELECT sum(gained_units) / sum(lost_units)
               - sum(sold - usual) FILTER (NOT is_out) / sum(usual - sold) FILTER (is_out),
               sum(abs(clean_units - usual)) FILTER (is_out) / sum(abs(sold - usual)) FILTER (is_out)
        FROM days WHERE source = 'shelf_day' AND usual IS NOT NULL
        GROUP BY ROLLUP (family_id) HAVING count_if(is_out) >= 1000
    """).fetchall()
    assert len(metrics) > 10 or given == "awkward"
    assert all(
        abs(rate_error) < 0.08 and residual_ratio < 0.35
        for rate_error, residual_ratio in metrics
    ), metrics
