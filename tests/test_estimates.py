"""Tests for sketches, sampling, plan balancing and basket counts against exact results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfcast import Database, Period
from shelfcast.operators.balancing import ConvergenceError, plan_balancing
from shelfcast.operators.baskets import (
    companion_products,
    estimate_product_reach,
    reach_sketches,
)
from shelfcast.operators.sales_stats import estimate_demand_quantiles
from shelfcast.operators.series_models import detect_level_shift
from shelfcast.operators.stock import latest_stock
from shelfcast.operators.stock_review import stock_audit_sample
from shelfcast.queries.sales import approx_product_reach
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

WEEK = Period.week("2020-02-06")


def test_quantile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    large_group_df = spark.range(40_000, numPartitions=8).selectExpr(
        "DATE '2020-02-06'",
        "NULL",
        "id",
        "500L",
        "int(exp(pmod(hash(id), 1000) / 100))",
    )
    sale = Database(spark, awkward_dir)["sale"].union(large_group_df)
    groups = {}
    for row in sale.where("sale_count <> 0").collect():
        groups.setdefault((row.product_id, row.sale_date.isoweekday()), []).append(
            row.sale_count
        )
    result = collect_sorted_rows(estimate_demand_quantiles(sale))
    assert {row[:2]: row[2] for row in result} == {
        key: len(counts) for key, counts in groups.items()
    }
    for product, dw, _, *estimates in result:
        counts = np.array(groups[product, dw])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in counts
            assert (counts <= estimate).mean() >= quantile - 0.005 and (
                counts < estimate
            ).mean() <= quantile + 0.005


def test_reach_is_exact_for_small_groups(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT product_id, period, day - if(period = 'week', (isodow(day) + 3) % 7, 0)::INT,
                  count(DISTINCT branch_id), count(DISTINCT receipt_id)
           FROM (SELECT *, sold_at::DATE AS day, unnest(['day', 'week']) AS period FROM till_line)
           WHERE product_id IS NOT NULL AND day IS NOT NULL AND quantity > 0 GROUP BY ALL"""
    )
    assert_same_rows(
        approx_product_reach(spark, awkward_dir).collect(), expected.fetchall()
    )


def test_high_cardinality_reach_sketch_is_accurate_bounded_and_deterministic(spark):
    till_lines = spark.range(200_000).selectExpr(
        "id AS receipt_id",
        "id % 30001 AS branch_id",
        "2L AS product_id",
        "1 AS quantity",
        "TIMESTAMP_NTZ '2020-02-13 10:00:00' + make_dt_interval(int(id % 2)) AS sold_at",
    )
    sketches = reach_sketches(till_lines)
    assert all(len(row.receipts) < 70_000 for row in sketches.collect())
    reach = collect_sorted_rows(estimate_product_reach(sketches))
    assert np.allclose(
        [row[3:] for row in reach],
        [(30_001, 100_000), (30_001, 100_000), (30_001, 200_000)],
        rtol=0.05,
    )
    assert (
        collect_sorted_rows(
            estimate_product_reach(
                reach_sketches(till_lines.union(till_lines).repartition(3))
            )
        )
        == reach
    )


def test_audit_sample_selects_ten_percent_per_store_deterministically(
    spark, awkward_dir
):
    remain = Database(spark, awkward_dir)["remain"]
    stock_counts = {
        (branch, product): count
        for branch, product, _, count in collect_sorted_rows(latest_stock(remain))
    }
    sample = collect_sorted_rows(stock_audit_sample(remain))
    for branch, product_count in Counter(branch for branch, _ in stock_counts).items():
        branch_sample = [row for row in sample if row[0] == branch]
        assert [row[1] for row in branch_sample] == list(
            range(1, (product_count + 9) // 10 + 1)
        )
        assert [row[2] for row in branch_sample] == sorted(
            {row[2] for row in branch_sample}
        )
        assert sum(row[4] for row in branch_sample) == pytest.approx(product_count)
    assert all(
        stock_counts[branch, product] == count
        for branch, _, product, count, _ in sample
    )
    assert (
        collect_sorted_rows(stock_audit_sample(remain.union(remain).repartition(5)))
        == sample
    )


def test_audit_sample_is_uniform_across_products(spark):
    remain = spark.range(40_000).selectExpr(
        "DATE '2020-02-06' AS remain_date",
        "id div 20 AS branch_id",
        "id % 20 AS product_id",
        "5 AS remain_count",
    )
    sample_counts = Counter(
        row[2] for row in collect_sorted_rows(stock_audit_sample(remain))
    )
    assert len(sample_counts) == 20 and all(
        150 < count < 250 for count in sample_counts.values()
    )


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_balanced_plan_matches_branch_and_product_totals(spark, awkward_dir, tables):
    input_dir = awkward_dir if tables == "awkward" else data_dir("sf0.001")
    database = Database(spark, input_dir)
    balanced = plan_balancing(
        database["stored_sales_plan"], database["sale"], WEEK
    ).toPandas()
    expected_cells = connect_duckdb(input_dir).sql(
        """FROM (SELECT branch_id, product_id, sum(sale_plan_count) AS planned FROM stored_sales_plan
                 WHERE sale_plan_date BETWEEN '2020-02-06' AND '2020-02-12' GROUP BY ALL)
           JOIN (SELECT branch_id, product_id, sum(sale_count) AS sold FROM sale
                 WHERE sale_date BETWEEN '2020-01-30' AND '2020-02-05' GROUP BY ALL) USING (branch_id, product_id)
           WHERE planned > 0 AND sold > 0"""
    )
    assert_same_rows(
        balanced.iloc[:, :4].itertuples(index=False), expected_cells.fetchall()
    )
    assert np.allclose(
        balanced.balanced_units,
        balanced.planned_units * balanced.branch_factor * balanced.product_factor,
    )
    for dimension in ("branch", "product"):
        groups = balanced.groupby(f"{dimension}_id")
        assert (groups[f"{dimension}_factor"].nunique() == 1).all() and (
            balanced[f"{dimension}_factor"] > 0
        ).all()
        assert np.allclose(
            groups.balanced_units.sum(), groups.sold_units.sum(), rtol=0.001, atol=0
        )


def test_balancing_raises_when_not_converged(spark):
    database = Database(spark, data_dir("sf0.001"))
    with pytest.raises(ConvergenceError):
        plan_balancing(
            database["stored_sales_plan"], database["sale"], WEEK, max_sweeps=2
        )


@pytest.mark.parametrize("short_basket", [2, 9])
def test_companion_counts_are_exact_for_any_basket_size_threshold(
    spark, many_partitions, short_basket
):
    rng = random.Random(short_basket)
    receipts = [
        {int(rng.expovariate(0.08)) for _ in range(rng.choice([1, 2, 2, 4, 8, 16]))}
        for _ in range(400)
    ]
    receipts += [set(range(300))] * 2 + [set(range(100, 112))] * 3
    till_lines = [
        (0, receipt, 1, product, quantity, None, None)
        for receipt, products in enumerate(receipts)
        for product, quantity in [
            *((product, 1) for product in products),
            (None, 1),
            (999, -1),
        ]
    ]
    pair_counts = Counter(
        pair for products in receipts for pair in combinations(sorted(products), 2)
    )
    result = collect_sorted_rows(
        companion_products(
            create_df(spark, "till_line", till_lines), short_basket=short_basket
        )
    )
    assert {row[:2]: row[2] for row in result} == {
        pair: count for pair, count in pair_counts.items() if count >= 5
    }


def test_level_shift_breaks_ties_by_earliest_date(spark):
    max_int = 2**31 - 1
    counts = [max_int - 1] * 7 + [max_int] * 7 + [max_int - 1] * 7
    sale = create_df(
        spark,
        "sale",
        [
            (f"2020-01-{day:02}", None, 1, 1, count)
            for day, count in enumerate(counts, start=1)
        ],
    )
    assert_same_rows(
        collect_sorted_rows(detect_level_shift(sale)),
        [(1, 1, "2020-01-08", max_int - 1.0, max_int - 0.5, 0.25)],
    )
