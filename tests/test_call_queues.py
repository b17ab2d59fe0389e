"""Tests for call queues scoped to a subset of stores and products, whose results depend on the scope-filter joins."""

import pytest

from shelfcast.operators.calls import (
    CallScanFilter,
    call_outcomes,
    check_calls,
    explode_call_days,
    get_effective_call_days,
)
from shelfcast.queries import all_queries
from tests.awkward_chain import generate_edge_case_tables
from tests.support import (
    append_parquet_files,
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def scoped_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset, keeping only calls scoped to two stores, one product, or a single series."""
    tables = generate_edge_case_tables(seed=2)
    included_scopes = {(0, None), (3, None), (None, 2)}
    tables["plan_call"] = [
        call
        for call in tables["plan_call"]
        if call[-2:] in included_scopes or None not in call[-2:]
    ]
    return append_parquet_files(tmp_path_factory.mktemp("scoped"), **tables)


@pytest.mark.parametrize("name", ["forecast_call_batch", "load_call_batch"])
def test_overlapping_scopes_without_chain_wide_call_match_reference_sql(
    spark, scoped_dir, name
):
    result = all_queries()[name](spark, scoped_dir)
    assert (
        0
        < result.filter("call_id IS NOT NULL").count()
        < assert_matches_sql(result, name, scoped_dir)
    )


def make_checked_calls(spark, *calls: tuple):
    """Build validated calls from (job, first_day, first_analyze_day, store, product) tuples.

    All calls share a timestamp, so their IDs determine precedence.
    """
    rows = [
        (i, "2020-02-01 10:00", job, day, history_start, 3, *scope)
        for i, (job, day, history_start, *scope) in enumerate(calls)
    ]
    return check_calls(create_df(spark, "plan_call", rows))


def test_call_is_overridden_only_by_later_call_of_same_job_covering_its_scope(spark):
    checked_calls = make_checked_calls(
        spark,
        ("plan", "2020-02-06", None, 1, 2),
        ("plan", "2020-02-06", None, None, 2),
        ("plan", "2020-02-06", None, 1, None),
        ("plan", "2020-02-10", None, None, None),
        ("plan", "2020-02-10", None, 0, None),
        ("load", "2020-02-06", None, None, None),
        ("plan", "2020-02-06", "2020-03-01", None, None),
    )
    assert collect_sorted_rows(call_outcomes(checked_calls)) == [
        (0, "plan", 7, 7, 3, "overridden"),
        (1, "plan", 7, 3, 3, "partly_overridden"),
        (2, "plan", 7, 3, 3, "partly_overridden"),
        (3, "plan", 7, 0, None, "standing"),
        (4, "plan", 7, 0, None, "standing"),
        (5, "load", 1, 0, None, "standing"),
    ]
    assert call_outcomes(make_checked_calls(spark)).count() == 0


def test_overridden_full_history_call_does_not_widen_scan(spark):
    full_history_call = ("plan", "2020-02-06", None, None, None)
    correction = ("plan", "2020-02-06", "2020-01-30", None, None)
    call_days = explode_call_days(
        make_checked_calls(spark, full_history_call, correction), "plan"
    )
    sale = spark.range(1, 201).selectExpr(
        "DATE '2020-02-06' - int(id) AS sale_date",
        "1 AS dw",
        "1L AS branch_id",
        "2L AS product_id",
        "1 AS sale_count",
    )
    assert [
        CallScanFilter.of(df).sale_days(sale).count()
        for df in (call_days, get_effective_call_days(call_days))
    ] == [200, 7]
