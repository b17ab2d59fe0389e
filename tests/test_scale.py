"""Scalability tests covering predicate pushdown, shuffle counts and skew handling."""

import random
import re
from datetime import date
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast import Database, Scope
from shelfcast.operators.calls import CallScanFilter, check_calls, explode_call_days
from shelfcast.operators.forecast import sales_plan
from shelfcast.operators.sales_stats import sales_outliers, weekday_sales_stats
from shelfcast.operators.screening import get_rejected_rows, validate_table
from shelfcast.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_skewed_lookup,
    with_running_totals,
)
from shelfcast.operators.stock import (
    get_counts_and_later_sales,
    latest_stock,
    stock_estimate,
)
from shelfcast.queries.reports import stock_plan_load_report
from shelfcast.sources.scratch import is_local_folder_on_cluster, materialize
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def test_forecast_pushes_down_filters_and_shuffles_once(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    sale_df = Database(spark, data_dir("sf0.001"))["sale"]
    plan = get_executed_plan(
        sales_plan(sale_df, "2020-02-06", "2020-01-02", Scope(product_id=6))
    )
    assert plan.count("Exchange") == 1
    assert "EqualTo(product_id,6)" in plan
    assert (
        "LessThan(sale_date,2020-02-06)" in plan
        and "GreaterThanOrEqual(sale_date,2020-01-02)" in plan
    )


def test_report_pushes_down_product_filter(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        r"FileScan parquet \[\w+_date.*",
        get_executed_plan(stock_plan_load_report(spark, data_dir("sf0.001"))),
    )
    assert len(scans) == 3 and all("EqualTo(product_id,2)" in scan for scan in scans)


def test_latest_stock_does_not_sort(spark):
    assert "Sort" not in get_executed_plan(
        latest_stock(Database(spark, data_dir("sf0.001"))["remain"])
    )


def test_stock_estimate_scans_counts_once_and_adds_one_shuffle(spark):
    database = Database(spark, data_dir("sf0.001"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    remain_df = database["remain"]
    estimate_df = stock_estimate(
        remain_df.mapInArrow(count_rows, remain_df.schema),
        database["sale"],
        "2020-02-06",
    )
    assert get_executed_plan(estimate_df).count("Exchange hashpartitioning") == 1
    assert estimate_df.collect() and rows_read.value == remain_df.count()


@pytest.fixture
def skewed_sale(spark):
    """Return 90,000 sales on a single day, a third of which belong to one series."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "DATE '2020-02-04' AS sale_date",
        "2 AS dw",
        "if(id % 3 = 0, 0, id % 300) AS branch_id",
        "2L AS product_id",
        "int(id % 1000 + 1) AS sale_count",
    )


def test_stock_estimate_aggregates_skewed_series_before_joining(
    spark, settings, skewed_sale
):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    remain_df = create_df(
        spark, "remain", [("2020-02-01", branch_id, 2, 10) for branch_id in range(300)]
    )
    estimate_df = stock_estimate(remain_df, skewed_sale, "2020-02-06")
    plan_nodes = re.findall(
        r"Exchange|HashAggregate|Join|Range \(", get_executed_plan(estimate_df)
    )
    assert plan_nodes[plan_nodes.index("Range (") - 1] == "HashAggregate"
    assert sum(row.sold_since for row in estimate_df.collect()) == 90 * 500_500


@pytest.fixture
def long_history(spark):
    """Return sales for 100 stores, each selling one unit on each of the 200 days up to 5 February."""
    return materialize(
        spark.range(100 * 200).selectExpr(
            "DATE '2020-02-05' - int(id div 100) AS sale_date",
            "1 AS dw",
            "id % 100 AS branch_id",
            "2L AS product_id",
            "1 AS sale_count",
        )
    )


def make_latest_stock_counts(spark, *dates: str):
    """Build stock counts for 100 stores: the first stores use `dates` and the rest use 5 February."""
    count_dates = [*dates, *["2020-02-05"] * (100 - len(dates))]
    return create_df(
        spark,
        "remain",
        [(day, branch_id, 2, 500) for branch_id, day in enumerate(count_dates)],
    )


def test_one_stale_count_does_not_pull_in_history_of_other_series(
    spark, many_partitions, long_history
):
    remain_df = make_latest_stock_counts(spark, "2019-01-01", "2020-02-03")
    assert [
        row[3]
        for row in collect_sorted_rows(
            stock_estimate(remain_df, long_history, "2020-02-06")
        )
    ] == [200, 2, *[0] * 98]
    _, sale_df = get_counts_and_later_sales(remain_df, long_history, date(2020, 2, 6))
    assert (
        sale_df.count() < 0.06 * long_history.count()
        and "Exchange hashpartitioning" not in get_executed_plan(sale_df)
    )


def test_recent_counts_push_down_oldest_count_date_without_join(
    spark, settings, long_history
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    _, sale_df = get_counts_and_later_sales(
        make_latest_stock_counts(spark, "2020-02-03"), long_history, date(2020, 2, 6)
    )
    assert "GreaterThan(sale_date,2020-02-03)" in get_executed_plan(
        sale_df
    ) and "Join" not in get_executed_plan(sale_df)
    assert sale_df.count() == 200


def test_only_stalest_series_are_broadcast_when_over_limit(
    spark, settings, long_history
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    remain_df = make_latest_stock_counts(
        spark, "2019-01-01", "2019-12-01", *["2020-01-20"] * 30
    )
    _, sale_df = get_counts_and_later_sales(
        remain_df, long_history, date(2020, 2, 6), broadcast_rows=5
    )
    _, sort_merge_plan, broadcast_plan = re.split(
        "SortMergeJoin|BroadcastHashJoin", get_executed_plan(sale_df)
    )
    assert (
        "GreaterThan(sale_date,2020-01-20)" in sort_merge_plan
        and "LessThan(remain_date,2020-01-20)" in broadcast_plan
    )
    assert sale_df.count() == 200 + 66 + 30 * 16 + 68 * 7


@pytest.mark.parametrize("broadcast_rows", [0, 4])
def test_stock_estimate_is_independent_of_broadcast_limit(
    spark, awkward_dir, broadcast_rows
):
    database = Database(spark, awkward_dir)
    estimate_df = stock_estimate(
        database["remain"], database["sale"], "2020-02-06", broadcast_rows
    )
    assert assert_matches_sql(estimate_df, "stock_estimate", awkward_dir) > 0


def test_stock_estimate_includes_all_sales_for_counts_near_one_week_boundary(
    spark, long_history
):
    remain_df = make_latest_stock_counts(
        spark, *(f"2020-01-{day}" for day in range(26, 32))
    )
    assert [
        row[3]
        for row in collect_sorted_rows(
            stock_estimate(remain_df, long_history, "2020-02-06")
        )[:7]
    ] == [10, 9, 8, 7, 6, 5, 0]
    assert stock_estimate(remain_df.limit(0), long_history, "2020-02-06").count() == 0


def make_claims(spark, job: str, *calls: tuple):
    """Build one row per call and day for three-day calls starting on 6 February.

    Each call is given as (first_analyze_day, branch_id, product_id).
    """
    rows = [
        (call_id, "2020-02-01 10:00", job, "2020-02-06", first_analyze_day, 3, *scope)
        for call_id, (first_analyze_day, *scope) in enumerate(calls)
    ]
    return explode_call_days(check_calls(create_df(spark, "plan_call", rows)), job)


def make_reach(spark, job: str, *scopes: tuple) -> CallScanFilter:
    return CallScanFilter.of(
        make_claims(spark, job, *(("2020-01-09", *scope) for scope in scopes))
    )


def test_long_lookback_for_one_store_does_not_widen_chain_wide_filter(
    spark, many_partitions, long_history
):
    calls = (
        ("2020-02-01", None, None),
        (None, 3, None),
        ("2020-01-07", 4, 2),
        ("2020-01-27", 4, None),
        (None, None, 7),
    )
    call_days_df = make_claims(spark, "plan", *calls)
    filtered_df = long_history.filter(
        CallScanFilter.of(call_days_df).covers("sale_date")
    )
    assert filtered_df.count() == 200 + 30 + 98 * 5
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("parquet [sale_date") == 1
    )


def test_scopes_over_broadcast_limit_fall_back_to_date_filter(spark, long_history):
    call_days_df = make_claims(
        spark, "plan", ("2020-02-01", 1, None), ("2020-02-03", 2, None), (None, 3, 2)
    )
    within_limit_df, over_limit_df = (
        long_history.filter(CallScanFilter.of(call_days_df, limit).covers("sale_date"))
        for limit in (2, 1)
    )
    assert (within_limit_df.count(), over_limit_df.count()) == (
        5 + 3 + 200,
        99 * 5 + 200,
    )
    assert get_executed_plan(over_limit_df).count("BroadcastExchange") == 1


def test_call_queues_read_only_requested_dates_and_scopes(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    database = Database(spark, data_dir("sf0.01"))
    sale_days_df = make_reach(spark, "plan", (3, None), (4, 2)).sale_days(
        database["sale"]
    )
    plan_days_df = make_reach(spark, "load", (None, 6)).plan_days(
        database["stored_sales_plan"]
    )
    assert all(
        predicate in get_executed_plan(sale_days_df)
        for predicate in ("Equal(sale_date,2020-01-09)", "Than(sale_date,2020-02-06)")
    )
    assert all(
        f"OrEqual(sale_plan_date,2020-02-0{day})" in get_executed_plan(plan_days_df)
        for day in (6, 8)
    )
    assert 0 < sale_days_df.count() < 0.1 * database["sale"].count()


def test_skewed_series_with_many_distinct_counts_is_aggregated_before_joining_calls(
    spark, skewed_sale
):
    hot_key_df = (
        make_reach(spark, "plan", (None, None))
        .sale_days(skewed_sale)
        .filter("branch_id = 0")
    )
    assert collect_sorted_rows(hot_key_df.select("nonzero_rows")) == [(30_000,)]


def test_broadcast_if_small_uses_row_count_not_size_estimate(spark):
    df, keys_df = spark.range(10**9), spark.range(10)
    assert "Broadcast" in get_executed_plan(
        join_skewed_lookup(
            df, broadcast_if_small(keys_df, MAX_BROADCAST_ROWS), ["id"], "left_semi"
        )
    )
    assert "Broadcast" not in get_executed_plan(
        join_skewed_lookup(
            df, broadcast_if_small(keys_df, MAX_BROADCAST_ROWS + 1), ["id"], "left_semi"
        )
    )


def test_local_scratch_path_is_flagged_only_on_cluster():
    assert is_local_folder_on_cluster(
        "file:/home/planner/spark-warehouse/_scratch", "yarn"
    )
    assert not is_local_folder_on_cluster(
        "file:/home/planner/spark-warehouse/_scratch", "local[8]"
    )
    assert not is_local_folder_on_cluster(
        "hdfs://names/warehouse/_scratch", "yarn"
    ) and not is_local_folder_on_cluster("/mnt/shared", "yarn")


def test_weekday_stats_keep_all_rows_and_split_skewed_series_across_tasks(
    settings, skewed_sale
):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    stats_df = weekday_sales_stats(skewed_sale)
    assert len(stats_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(stats_df)


def test_weekday_stats_shuffle_each_row_once_to_aggregate_and_once_to_sort(
    many_partitions, long_history
):
    stats_df = weekday_sales_stats(long_history)
    assert (
        len(stats_df.collect()) == 20_000
        and count_shuffled_rows(stats_df) == 2 * 20_000
    )


@pytest.mark.parametrize("crowd", [1, 2, 100])
def test_weekday_stats_with_nulls_and_duplicates_are_independent_of_skew_threshold(
    spark, many_partitions, crowd
):
    expected = [
        ("2020-02-06", 4, 1, None, 7, 7, 7, 7),
        ("2020-02-06", 4, None, 2, -1, -1, -2, -1),
        *[("2020-02-06", None, 1, 2, 2**31 - 1, 2**31 - 1, 2**31 - 1, 2**31 - 1)] * 2,
        *[("2020-02-06", 4, 1, 2, 5, 6, 5, 9)] * 2,
        ("2020-01-30", 4, None, 2, -2, -1, -2, -1),
        (None, 4, 1, 2, 9, 6, 5, 9),
    ]
    excluded_rows = [("2020-02-06", 4, 1, 2, 0), ("2020-02-06", 4, 1, 2, None)]
    sale_df = create_df(
        spark, "sale", [*excluded_rows, *(row[:5] for row in reversed(expected))]
    )
    stats_rows = weekday_sales_stats(sale_df, crowd=crowd).collect()
    assert [(day and str(day), *rest) for day, *rest in stats_rows] == expected
    assert weekday_sales_stats(sale_df.limit(0), crowd=crowd).count() == 0


def test_conflicting_rows_of_hot_key_are_validated_across_tasks(
    settings, many_partitions, skewed_sale
):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    conflicting_df = skewed_sale.withColumn(
        "sale_count", F.hash(F.monotonically_increasing_id())
    )
    validated_df = validate_table("sale", materialize(conflicting_df), {})
    rows = validated_df.collect()
    assert {row.verdict for row in rows} == {"conflict"} and sum(
        row.copies for row in rows
    ) == 90_000
    assert "skew=true" in get_executed_plan(
        validated_df
    ) and "Window" not in get_executed_plan(validated_df)


def test_outliers_match_brute_force_for_skewed_and_small_groups(spark, many_partitions):
    rng = random.Random(3)
    sale_rows = []
    expected = []
    for branch_id, group_size in enumerate([6, 20, 21, 22, 600, 901]):
        counts = [*(rng.randint(1, 80) for _ in range(group_size - 2)), 2**31 - 1, -900]
        rows = [
            (rng.choice(["2020-01-28", "2020-02-04"]), branch_id, 2, count)
            for count in counts
        ]
        median_count = median(counts)
        median_abs_deviation = median(abs(count - median_count) for count in counts)
        sale_rows += [(day, 2, *rest) for day, *rest in rows]
        expected += [
            (*row, median_count, median_abs_deviation)
            for row in rows
            if abs(row[3] - median_count) > 5 * max(median_abs_deviation, 1)
        ]
    assert collect_sorted_rows(
        sales_outliers(create_df(spark, "sale", sale_rows), crowd=20)
    ) == sorted(expected)


def test_join_skewed_lookup_never_broadcasts_left_side(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9).withColumn("value", F.col("id") * 2)
    assert "Broadcast" not in get_executed_plan(
        join_skewed_lookup(small_df, large_df, ["id"])
    )
    assert "Broadcast" in get_executed_plan(
        join_skewed_lookup(large_df, small_df, ["id"])
    )


def test_join_skewed_lookup_matches_null_keys(spark):
    df = create_df(spark, "key INT", [(None,), (1,), (2,)])
    lookup_df = create_df(spark, "key INT, value STRING", [(None, "none"), (1, "one")])
    assert collect_sorted_rows(join_skewed_lookup(df, lookup_df, ["key"], "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_running_totals_match_window_when_groups_span_partitions(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 20 END AS key",
        "hash(id) % 5 AS size",
    )
    order_by = [F.desc("size"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.select("*", F.sum("size").over(window), F.count("*").over(window))
    assert collect_sorted_rows(
        with_running_totals(df, ["key"], order_by, so_far="size", place=F.lit(1))
    ) == collect_sorted_rows(expected_df)


def test_large_number_of_rejected_duplicates_is_spread_across_partitions(spark):
    rejected_df = get_rejected_rows(
        create_df(
            spark,
            "id BIGINT, copies BIGINT, verdict STRING",
            [(1, 1_000_001, "loaded")],
        )
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            rejected_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1_000_000 and len(partition_sizes) > 1
