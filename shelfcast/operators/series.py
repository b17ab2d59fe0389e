"""Aggregation of the four daily tables to one row per series and day."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import build_weekday_array, weekday
from shelfcast.operators.portions import PartitionPlan, deal_in_order

SERIES_KEY = ["branch_id", "product_id"]


@dataclass(frozen=True)
class _Metric:
    name: str
    combine: str
    count: str
    day: str


_METRICS = {
    "sale": _Metric("sold", "sum", "sale_count", "sale_date"),
    "remain": _Metric("counted", "min", "remain_count", "remain_date"),
    "sales_plan": _Metric("planned", "sum", "sale_plan_count", "sale_plan_date"),
    "load_plan": _Metric("boxes", "sum", "load_plan_box_count", "load_plan_date"),
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def series_day_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ``day``."""
    return Window.partitionBy(*SERIES_KEY).orderBy("day")


def _union_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            *SERIES_KEY,
            f"{_METRICS[table_name].day} AS day",
            f"{_METRICS[table_name].count} AS {_METRICS[table_name].name}",
        )
        for table_name, df in tables.items()
    )


def _daily_aggregates(table_names: Iterable[str]) -> list[Column]:
    return [
        F.expr(f"{metric.combine}({metric.name})").alias(metric.name)
        for metric in map(_METRICS.get, table_names)
    ]


def aggregate_daily_metrics(**tables: DataFrame) -> DataFrame:
    """Aggregate the given tables to one row per series and ``day`` found in any of them, in a single shuffle.

    The tables ``sale``, ``sales_plan`` and ``load_plan`` are summed into ``sold``, ``planned`` and ``boxes``.
    ``remain`` produces ``counted``, the minimum count, which is the conservative choice when a store
    reports several. A metric is null if it has no non-null input.
    """
    metrics_df = _union_metrics(tables)
    return PartitionPlan.of(metrics_df, *SERIES_KEY).aggregate(
        metrics_df, [*SERIES_KEY, "day"], *_daily_aggregates(tables)
    )


def daily_metrics_by_date(**tables: DataFrame) -> DataFrame:
    """Like :func:`aggregate_daily_metrics`, with few dates per partition to suit a date-partitioned write."""
    metrics_df = _union_metrics(tables)
    partition_plan = PartitionPlan.of(metrics_df, "day", *SERIES_KEY, how=deal_in_order)
    return partition_plan.aggregate(
        metrics_df, [*SERIES_KEY, "day"], *_daily_aggregates(tables)
    )


def pack_weekly_metrics(**tables: DataFrame) -> DataFrame:
    """Like :func:`aggregate_daily_metrics`, packed into one row per series and ``monday``.

    Each metric is an array of seven daily values, and each series is in a single partition.
    """
    aggregates = (
        build_weekday_array(
            f"{metric.combine}(if(dw = {{dw}}, {metric.name}, NULL))"
        ).alias(metric.name)
        for metric in map(_METRICS.get, tables)
    )
    metrics_df = _union_metrics(tables)
    partition_plan = PartitionPlan.of(metrics_df, *SERIES_KEY)
    week_key = [*SERIES_KEY, F.expr("day - weekday(day) AS monday")]
    return partition_plan.deal(
        partition_plan.aggregate(
            metrics_df.withColumn("dw", weekday("day")), week_key, *aggregates
        )
    )


def daily_metrics_by_series(**tables: DataFrame) -> DataFrame:
    """Like :func:`aggregate_daily_metrics`, partitioned by series for per-series windows and aggregations.

    Days are packed into weekly arrays for the aggregation and sort, which pays off for dense tables such
    as sales but not for sparse ones. Days on which all metrics are null are dropped.
    """
    metric_names = [_METRICS[table_name].name for table_name in tables]
    return (
        pack_weekly_metrics(**tables)
        .sortWithinPartitions(*SERIES_KEY, "monday")
        .selectExpr("*", "explode(sequence(0, 6)) AS offset")
        .selectExpr(
            *SERIES_KEY,
            "monday + offset AS day",
            *(f"{name}[offset] AS {name}" for name in metric_names),
        )
        .dropna("all", subset=metric_names)
    )


def filter_nonempty_shipments(load_plan: DataFrame) -> DataFrame:
    """Return the load plan rows with a positive box count."""
    return load_plan.filter("load_plan_box_count > 0")
