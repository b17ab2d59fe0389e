"""Tests that large inputs are processed in partitions of bounded size without changing the results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from shelfcast import Database
from shelfcast.learning import substitution
from shelfcast.operators import allocation, portions
from shelfcast.operators.plan_review import history_window_backtest
from shelfcast.operators.sales_stats import sales_outliers
from shelfcast.operators.screening import validate_table
from shelfcast.operators.series import aggregate_daily_metrics, daily_metrics_by_series
from shelfcast.operators.stockout_causes import leading_causes
from shelfcast.plans import reporting
from shelfcast.plans.centres import distribute_shipments
from shelfcast.plans.loading import load_database
from shelfcast.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)

TASK_ROWS = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(portions, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def awkward(spark, awkward_dir, tmp_path, monkeypatch) -> Database:
    """Return the edge-case database, with ``TASK_ROWS`` lowered to exercise the large-input code paths."""
    monkeypatch.setattr(portions, "TASK_ROWS", 100)
    return Database(spark, awkward_dir, str(tmp_path))


@pytest.fixture(scope="module")
def sale(spark) -> DataFrame:
    """Return twelve weeks of daily sales for five products in 60 stores."""
    return materialize(
        spark.range(84 * 5 * 60)
        .withColumn("sale_date", F.expr("DATE '2020-02-05' - int(id div 300)"))
        .selectExpr(
            "sale_date",
            "weekday(sale_date) + 1 AS dw",
            "id % 60 AS branch_id",
            "id div 60 % 5 AS product_id",
            "pmod(hash(id), 9) + 1 AS sale_count",
        )
    )


def max_partition_row_count(df: DataFrame) -> int:
    return max(
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    )


def get_file_row_counts(path: str) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in Path(path).glob("*=*/part-*")]


def aggregates_before_shuffle(df: DataFrame, column: str) -> bool:
    """Return whether a Parquet scan whose first column is ``column`` is aggregated before its first shuffle."""
    plan_nodes = re.findall(
        rf"Exchange \w+partitioning|HashAggregate|FileScan parquet \[{column}",
        get_executed_plan(df),
    )
    return "HashAggregate FileScan" in " ".join(plan_nodes)


@pytest.mark.parametrize("row_count", [1, 1001, 200_000, 999_999, 10**6 + 1, 10**9])
def test_rows_per_task_are_bounded_for_any_input_size(row_count):
    assert row_count / portions.estimate_task_count(row_count) <= 5 * TASK_ROWS


def test_hot_keys_are_pre_aggregated_before_shuffle_without_losing_rows(spark):
    df = materialize(
        spark.range(9000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
        )
    )
    partition_plan = portions.PartitionPlan.of(df, "key")
    sums = partition_plan.aggregate(df, ["key"], F.sum("id"))
    assert len(partition_plan.hot) == 2 and aggregates_before_shuffle(sums, "key")
    assert collect_sorted_rows(sums) == collect_sorted_rows(df.groupBy("key").sum("id"))


def test_validation_splits_hot_key_with_skew_join(settings, many_partitions, sale):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "20k" for name in size_configs})
    conflicting_df = sale.limit(1).withColumn(
        "sale_count", F.expr("explode(sequence(100, 50099))")
    )
    validated = validate_table("sale", materialize(sale.union(conflicting_df)), {})
    assert sum(row.verdict == "conflict" for row in validated.collect()) == 50_001
    assert "skew=true" in get_executed_plan(validated)


def test_validation_avoids_map_side_aggregation_and_sorting(many_partitions, sale):
    validated = validate_table("sale", sale, {})
    assert not aggregates_before_shuffle(
        validated, "sale_date"
    ) and "Sort" not in get_executed_plan(validated)


@pytest.mark.parametrize("hot_copies", [0, 5000])
def test_validation_shuffles_large_table_once(spark, sale, hot_copies):
    hot_key_df = spark.range(hot_copies).selectExpr(
        "DATE '2020-02-05'", "3", "0L", "0L", "99"
    )
    dimensions = {
        name: spark.range(60).toDF(f"{name}_id") for name in ("branch", "product")
    }
    validated = validate_table("sale", materialize(sale.union(hot_key_df)), dimensions)
    assert sum(row.copies for row in validated.collect()) == sale.count() + hot_copies
    assert sale.count() <= count_shuffled_rows(validated) < 1.1 * sale.count()


def test_dimension_too_large_to_broadcast_adds_one_shuffle(
    spark, many_partitions, sale
):
    validated = validate_table(
        "sale", sale, {"branch": spark.range(60).toDF("branch_id")}
    )
    assert {row.verdict for row in validated.collect()} == {"loaded"}
    assert count_shuffled_rows(validated) < 2.1 * sale.count()


def test_large_and_small_table_validation_agree_on_null_keys_and_duplicate_ids(
    spark, monkeypatch
):
    day = ("2020-02-06", 4)
    sales = [
        (*day, 1, 2, 5),
        (*day, 1, 3, 5),
        (*day, 1, 3, 6),
        (*day, 1, 3, None),
        (*day, 7, 2, 5),
        (*day, 9, 2, 5),
    ]
    null_key_rows = [
        (None, 4, 1, 2, 5),
        (*day, None, 2, 5),
        (*day, None, 2, 6),
        (*day, 1, None, 5),
    ]
    df = materialize(
        create_df(spark, "sale", 2 * (sales + null_key_rows) + 9 * null_key_rows[:1])
    )
    dimensions = {
        "branch": create_df(
            spark, "branch", [(1, "a"), (7, "b"), (7, "b"), (None, "c")]
        ),
        "product": create_df(spark, "product", [(2, "a", 1), (3, "b", 1)]),
    }
    small_table_result = collect_sorted_rows(validate_table("sale", df, dimensions))
    monkeypatch.setattr(portions, "TASK_ROWS", 8)
    assert (
        collect_sorted_rows(validate_table("sale", df, dimensions))
        == small_table_result
    )
    assert [row[2:] for row in small_table_result] == [
        (1, 2, 5, 11, "null_value"),
        (None, 2, 5, 2, "null_value"),
        (None, 2, 6, 2, "null_value"),
        (1, None, 5, 2, "null_value"),
        (1, 2, 5, 2, "loaded"),
        (1, 3, None, 2, "null_value"),
        (1, 3, 5, 2, "conflict"),
        (1, 3, 6, 2, "conflict"),
        (7, 2, 5, 2, "conflict"),
        (7, 2, 5, 2, "conflict"),
        (9, 2, 5, 2, "unknown_id"),
    ]
    assert validate_table("sale", df.limit(0), dimensions).count() == 0


def test_partitioned_load_accounts_for_every_row(awkward, awkward_dir):
    assert assert_matches_sql(load_database(awkward), "database_load", awkward_dir) > 0
    assert max(get_file_row_counts(awkward.path_of("sale"))) < 2 * portions.TASK_ROWS


def test_daily_metrics_are_aggregated_in_bounded_partitions(sale):
    daily_metrics = aggregate_daily_metrics(sale=sale)
    assert (
        not aggregates_before_shuffle(daily_metrics, "sale_date")
        and max_partition_row_count(daily_metrics) < 2 * TASK_ROWS
    )


def test_dock_allocation_runs_in_bounded_partitions(sale):
    order_lines = sale.selectExpr(
        "sale_date AS load_plan_date",
        "branch_id % 6 AS centre_id",
        "product_id",
        "branch_id",
    )
    centre_stock = (
        order_lines.filter("branch_id < 6")
        .drop("branch_id")
        .selectExpr("*", "15L AS held", "60L AS room")
    )
    allocated = allocation._answer_dock_by_dock(
        order_lines.selectExpr("*", "2L AS open_boxes"), centre_stock
    )
    assert max_partition_row_count(allocated) < 2 * TASK_ROWS
    assert collect_sorted_rows(allocated.agg(F.sum("box_count"))) == [(84 * 6 * 60,)]


def test_partitioned_distribution_matches_reference_sql(awkward, awkward_dir):
    assert assert_matches_sql(
        distribute_shipments(awkward).read().drop("choice"),
        "centre_distribution",
        awkward_dir,
    )


@pytest.fixture
def shelf_days(spark, sale) -> DataFrame:
    """Return expected sales for one family whose first product is marked sold out on days it sells one unit."""
    daily_metrics = aggregate_daily_metrics(sale=sale).selectExpr(
        "*", "product_id = 0 AND sold = 1 AS is_sold_out"
    )
    return substitution.with_expected_sales(
        daily_metrics, spark.range(5).selectExpr("id AS product_id", "1 AS family")
    )


def test_cleaning_shuffles_only_groups_with_a_stockout(spark, shelf_days):
    rates = spark.range(5).selectExpr("id AS product_id", "0.5D AS substitution_rate")
    cleaned = substitution.estimate_true_demand(shelf_days, rates)
    plan_nodes = re.findall(
        r"Window|Exchange hashpartitioning|Filter .*NOT is_calm",
        get_executed_plan(cleaned),
    )
    assert "Window Exchange Filter" in " ".join(node.split()[0] for node in plan_nodes)
    count, lost_units, moved_units = cleaned.selectExpr(
        "count(demand_units)", "sum(lost_units)", "sum(moved_units)"
    ).first()
    assert (
        count == 84 * 300
        and lost_units > 0
        and moved_units == pytest.approx(lost_units / 2)
    )


def test_baseline_sales_use_stockout_free_days_of_same_weekday(spark):
    daily_rows = [
        (1, 1, "2020-01-06", 10, False),
        (1, 1, "2020-01-12", 4, False),
        (1, 1, "2020-01-13", 50, False),
        (1, 1, "2020-01-14", None, False),
        (1, 1, None, 1, False),
        (1, 2, "2020-01-13", 3, True),
    ]
    baseline = substitution._with_baseline_sales(
        create_df(
            spark,
            "branch_id BIGINT, product_id BIGINT, day DATE, sold BIGINT, is_sold_out BOOLEAN",
            daily_rows,
        ),
        create_df(spark, "product_id BIGINT, family BIGINT", [(1, 7), (2, 7)]),
    )
    assert collect_sorted_rows(
        baseline.select("product_id", "day", "is_calm", "usual")
    ) == [
        (1, None, True, 3.0),
        (1, "2020-01-06", True, 7.5),
        (1, "2020-01-12", True, 4.5),
        (1, "2020-01-13", False, 7.5),
        (1, "2020-01-14", True, 5.0),
        (2, "2020-01-13", False, 3.0),
    ]


def test_median_partition_count_scales_with_input_size(sale):
    plan = get_executed_plan(sales_outliers(sale))
    assert re.search(
        rf"hashpartitioning\(branch_id\S+ product_id\S+ dw\S+ {portions.estimate_task_count(sale.count())}\)",
        plan,
    )


def test_partitioned_outlier_detection_matches_reference_sql(awkward, awkward_dir):
    assert (
        assert_matches_sql(
            sales_outliers(awkward["sale"]), "sales_outliers", awkward_dir
        )
        > 0
    )


def test_planning_sheet_is_shuffled_once_before_joining_names(
    awkward, awkward_dir, many_partitions, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or write_parquet(writer, path),
    )
    table = reporting.publish_planning_sheet(awkward)
    assert re.findall(r"Join| Exchange", plans[-1]) == [*["Join"] * 4, " Exchange"]
    assert len(get_file_row_counts(table.path)) <= len(table.dates()) + int(
        re.search(r"FIRST, (\d+)\)", plans[-1])[1]
    )
    assert assert_matches_sql(table.read(), "planning_sheet", awkward_dir) > 0


def test_skewed_shelf_study_date_is_cleaned_in_bounded_partitions(database_with):
    series_keys = [(store, product) for store in range(1500) for product in range(4)]
    reports = [
        ("2020-01-06", store, product, 5, (store + product) % 10)
        for store, product in series_keys
    ]
    database = database_with(
        shelf_day=reports + reports[::7],
        product_family=[(product, 1) for product in range(4)],
    )
    table = substitution.learn_from_shelf_study(database)
    assert max(get_file_row_counts(table.path)) < 2 * TASK_ROWS
    totals = table.read().selectExpr(
        "count(*)", "sum(sale_count)", "count_if(is_sold_out)"
    )
    assert collect_sorted_rows(totals) == [(6000, 30_000, 600)]


def test_backtest_repartitions_sales_before_aggregating(sale):
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(branch_id.* (\d+)\)",
        get_executed_plan(history_window_backtest(sale)),
    )
    assert partition_counts == [str(portions.estimate_task_count(sale.count()))]


def test_partitioned_backtest_matches_reference_sql(awkward, awkward_dir):
    assert (
        assert_matches_sql(
            history_window_backtest(awkward["sale"]),
            "history_window_backtest",
            awkward_dir,
        )
        > 0
    )


def test_daily_metrics_by_series_shuffles_once_into_bounded_partitions(sale):
    daily_metrics = daily_metrics_by_series(sale=sale)
    assert (
        not aggregates_before_shuffle(daily_metrics, "sale_date")
        and get_executed_plan(daily_metrics).count("Exchange") == 1
    )
    assert max_partition_row_count(daily_metrics) < 2 * TASK_ROWS


def test_partitioned_stockout_causes_match_reference_sql(awkward, awkward_dir):
    assert (
        assert_matches_sql(
            reporting.stockout_causes(awkward), "stockout_causes", awkward_dir
        )
        > 0
    )


def test_leading_causes_avoid_map_side_aggregation_of_centre_stock(
    awkward, awkward_dir
):
    result = leading_causes(reporting.stockout_causes(awkward))
    assert not aggregates_before_shuffle(result, "stock_date")
    assert assert_matches_sql(result, "leading_stockout_causes", awkward_dir) > 0
