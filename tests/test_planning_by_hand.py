"""Tests for the forecast, stock estimate, shipment and reports against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from shelfcast import BadArgument, Database, Period, Scope
from shelfcast.operators.forecast import sales_plan
from shelfcast.operators.loads import horizon_demand, load_plan, net_requirement
from shelfcast.operators.packaging import round_to_boxes, shipment_units
from shelfcast.operators.reports import sales_vs_plan_report, stock_plan_load_report
from shelfcast.operators.sales_stats import weekday_sales_stats
from shelfcast.queries import reports, sales
from tests.small_chain import SHIPMENT_FROM_HISTORY
from tests.support import sort_rows, collect_sorted_rows

HORIZON = Period("2020-02-06", 3)


@pytest.fixture
def forecast(small_chain):
    return sales_plan(small_chain["sale"], "2020-02-06", "2020-01-02")


@pytest.fixture
def shipment(small_chain, forecast):
    return load_plan(
        forecast,
        *(small_chain[name] for name in ("remain", "sale", "product", "box_type")),
        HORIZON
    )


def test_forecast(forecast):
    units_by_series = {}
    for _, _, branch, product, units in collect_sorted_rows(forecast):
        units_by_series.setdefault((branch, product), []).append(units)
    assert units_by_series == {
        (1, 2): [61, 50, 53, 0, 0, 0, 7],
        (1, 6): [0, 0, 0, 0, 0, 0, 0],
        (1, 7): [0, 0, 3, 0, 0, 9, 0],
        (3, 2): [5, 0, 0, 0, 0, 0, 0],
        (3, 6): [12, 20, 0, 0, 4, 5, 3],
        (4, 2): [5, 0, 0, 0, 0, 0, 0],
    }


def test_net_requirement_demand_and_stock(small_chain, forecast):
    requirements = net_requirement(
        forecast, small_chain["remain"], small_chain["sale"], HORIZON
    )
    assert [row[:4] for row in collect_sorted_rows(requirements)] == [
        row[:4] for row in SHIPMENT_FROM_HISTORY
    ]


def test_shipment_boxes_and_units(small_chain, shipment):
    units = shipment_units(shipment, small_chain["product"], small_chain["box_type"])
    assert collect_sorted_rows(units) == [
        ("2020-02-06", *row[:2], *row[4:]) for row in SHIPMENT_FROM_HISTORY
    ]


def test_days_covered_counts_only_planned_days_in_horizon(forecast):
    assert {
        row[3]
        for row in collect_sorted_rows(
            horizon_demand(forecast, Period("2020-02-10", 30))
        )
    } == {3}


def test_stores_with_same_name_are_merged_in_both_reports(
    small_chain, forecast, shipment
):
    dimensions = small_chain["product"], small_chain["branch"]
    assert (
        sales_vs_plan_report(
            small_chain["sale"], forecast, *dimensions, product_id=2
        ).count()
        == 23
    )
    report = stock_plan_load_report(
        small_chain["remain"],
        forecast,
        shipment,
        *dimensions,
        small_chain["box_type"],
        2,
        "20200206",
        "20200208"
    )
    assert report.count() == 13


def test_report_requires_product_id(small_chain, forecast):
    with pytest.raises(BadArgument):
        sales_vs_plan_report(
            small_chain["sale"],
            forecast,
            small_chain["product"],
            small_chain["branch"],
            None,
        )


def test_weekday_stats_for_single_series(small_chain):
    thursdays = weekday_sales_stats(
        small_chain["sale"], Scope(branch_id=3, product_id=6), dw=4
    )
    assert collect_sorted_rows(thursdays) == [
        ("2020-01-23", 4, 3, 6, 10, 12, 10, 15),
        ("2020-01-30", 4, 3, 6, 15, 12, 10, 15),
    ]


@pytest.mark.parametrize(
    "scope", [Scope(branch_id=0), Scope(product_id=0), Scope(3, 6)], ids=str
)
def test_scoped_run_equals_filtered_full_run(spark, awkward_dir, scope):
    database = Database(spark, awkward_dir)
    tables = [
        database[name]
        for name in ("stored_sales_plan", "remain", "sale", "product", "box_type")
    ]
    for run in (
        lambda run_scope: sales_plan(database["sale"], "2020-02-06", scope=run_scope),
        lambda run_scope: load_plan(*tables, HORIZON, run_scope),
        lambda run_scope: weekday_sales_stats(database["sale"], run_scope),
    ):
        assert collect_sorted_rows(run(scope)) == collect_sorted_rows(
            run(Scope()).filter(scope.condition())
        )


def test_box_count_is_minimum_that_covers_demand(spark, awkward_dir):
    database = Database(spark, awkward_dir)
    requirements = net_requirement(
        database["stored_sales_plan"], database["remain"], database["sale"], HORIZON
    )
    rows = round_to_boxes(
        requirements, database["product"], database["box_type"]
    ).collect()
    assert any(row.box_count for row in rows)
    for row in rows:
        assert row.stock + row.box_count * row.count_of_units >= row.demand
        assert (
            row.box_count == 0
            or row.stock + (row.box_count - 1) * row.count_of_units < row.demand
        )


def test_forecast_ignores_future_sales(spark, awkward_dir):
    sale = Database(spark, awkward_dir)["sale"]
    past_sales = sale.filter(F.col("sale_date") < HORIZON.first_day)
    assert collect_sorted_rows(sales_plan(sale, "2020-02-06")) == collect_sorted_rows(
        sales_plan(past_sales, "2020-02-06")
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (reports.sales_vs_plan_report, lambda row: (row.branch, row.dw, row.sale_date)),
        (reports.stock_plan_load_report, lambda row: (row.branch, row.comment)),
        (
            sales.weekday_sales_stats,
            lambda row: (
                -row.sale_date.toordinal(),
                row.product_id,
                row.branch_id,
                row.dw,
            ),
        ),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, many_partitions, query, key):
    keys = [key(row) for row in query(spark, awkward_dir).collect()]
    assert keys == sort_rows(keys)
