"""Incremental stock positions must match a full recompute while reading only the last few days of data."""

import pytest

from shelfcast import Database
from shelfcast.arguments import BadArgument
from shelfcast.operators.positions import StockPosition
from shelfcast.plans.positions import position_table, settle_stock, read_stock_position
from shelfcast.plans.shipping import plan_shipment
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_rows


def sold(day: str, branch_id: int, units: int | None) -> tuple:
    return day, 1, branch_id, 2, units


@pytest.fixture
def four_stores(database_with) -> Database:
    """Create a database with one edge case per store.

    Store 1 oversells and has returns, store 2 has two stock counts on the same day,
    store 3 has its first count late, and store 4 has no counts.
    """
    old_counts = [("2019-01-01", 1, 2, 10), ("2020-01-30", 2, 2, 50)]
    new_counts = [
        ("2020-02-03", 1, 2, None),
        ("2020-02-03", 2, 2, 31),
        ("2020-02-03", 2, 2, 30),
    ]
    new_counts += [("2020-02-01", 3, 2, 9), ("2020-02-06", 3, 2, 99)]
    old_sales = [
        sold("2019-06-01", 1, 14),
        sold("2020-01-31", 2, 5),
        sold("2020-01-31", 3, 1),
    ]
    new_sales = [
        sold("2020-02-01", 1, -6),
        sold("2020-02-03", 2, 7),
        *[sold("2020-02-05", 2, 2)] * 2,
    ]
    new_sales += [
        sold("2020-02-02", 3, None),
        sold("2020-02-02", 4, 8),
        sold("2020-02-06", 1, 1),
    ]
    return database_with(remain=old_counts + new_counts, sale=old_sales + new_sales)


def test_advancing_position_reads_only_rows_since_position_date(four_stores, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    settle_stock(four_stores, position_day="2020-02-01")
    position = read_stock_position(four_stores, "2020-02-01")
    assert collect_sorted_rows(position.estimate()) == [
        (1, 2, "2019-01-01", 14, 0),
        (2, 2, "2020-01-30", 5, 45),
    ]

    estimate_df = position.advanced(
        four_stores["remain"], four_stores["sale"], "2020-02-06"
    ).estimate()
    assert all(
        f"GreaterThanOrEqual({table}_date,2020-02-01)" in get_executed_plan(estimate_df)
        for table in ("sale", "remain")
    )
    assert (
        "Join" not in get_executed_plan(estimate_df)
        and get_executed_plan(estimate_df).count("Exchange") == 2
    )
    assert collect_sorted_rows(estimate_df) == [
        (1, 2, "2019-01-01", 8, 2),
        (2, 2, "2020-02-03", 4, 26),
        (3, 2, "2020-02-01", 0, 9),
    ]

    assert (
        position.advanced(four_stores["remain"], four_stores["sale"], "2020-02-01")
        is position
    )
    with pytest.raises(BadArgument, match="taken back"):
        position.advanced(four_stores["remain"], four_stores["sale"], "2020-01-31")
    with pytest.raises(BadArgument, match="no stock position"):
        read_stock_position(four_stores, "2020-02-02")


def test_late_sale_is_included_after_later_positions_are_invalidated(
    four_stores, database_with
):
    for day in ("2020-01-31", "2020-02-01", "2020-02-06"):
        settle_stock(four_stores, position_day=day)
    database = database_with(sale=[sold("2020-01-31", 2, 20)])

    def settle_and_get_stock(**options) -> int:
        settle_stock(database, position_day="2020-02-02", **options)
        return (
            read_stock_position(database, "2020-02-02")
            .estimate()
            .filter("branch_id = 2")
            .first()
            .stock
        )

    assert (
        settle_and_get_stock(),
        settle_and_get_stock(changed_since="2020-01-31"),
    ) == (45, 25)
    assert position_table(database).dates() == ["2020-01-31", "2020-02-02"]


def test_settle_stock_retry_after_failure_does_not_double_count_sales(
    four_stores, stopped_at
):
    settle_stock(four_stores, position_day="2020-02-01")
    with stopped_at("stock_position/position_date=2020-02-06"):
        settle_stock(four_stores, position_day="2020-02-06")
    settle_stock(four_stores, position_day="2020-02-06")
    expected = StockPosition.from_history(
        four_stores["remain"], four_stores["sale"], "2020-02-06"
    )
    assert collect_sorted_rows(
        read_stock_position(four_stores, "2020-02-06").rows
    ) == collect_sorted_rows(expected.rows)


def test_irregular_increments_match_full_recompute(spark, many_partitions, awkward_dir):
    database = Database(spark, awkward_dir)
    tables = database["remain"], database["sale"]
    position = StockPosition.from_history(*tables, "1990-01-01")
    for day in ("2020-01-10", "2020-02-04", "2020-02-05", "2020-02-06"):
        position = position.advanced(*tables, day)
    assert assert_matches_sql(position.estimate(), "stock_estimate", awkward_dir) > 0


@pytest.mark.parametrize("scope", [{}, {"product_id": 2}])
def test_shipment_from_stored_position_matches_full_recompute(
    spark, awkward_dir, scope
):
    baseline_db, incremental_db = (Database.trial(spark, awkward_dir) for _ in range(2))
    settle_stock(incremental_db, position_day="2020-02-03")
    assert (
        plan_shipment(
            baseline_db, first_day="2020-02-06", day_count=3, **scope
        ).rows_written
        > 0
    )
    plan_shipment(
        incremental_db,
        first_day="2020-02-06",
        day_count=3,
        position_day="2020-02-03",
        **scope,
    )
    assert collect_sorted_rows(
        incremental_db["stored_load_plan"]
    ) == collect_sorted_rows(baseline_db["stored_load_plan"])
