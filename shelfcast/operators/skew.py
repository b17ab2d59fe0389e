"""Joins and running totals that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import Operand, or_zero
from shelfcast.sources.scratch import materialize

# Row limit for broadcasting a narrow DataFrame; roughly tens of megabytes in memory.
MAX_BROADCAST_ROWS = 500_000


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key only if the join has its own shuffles. A plain join next
    to an aggregation on the same columns reuses that aggregation's shuffle and cannot be split.
    Packing the join keys into a struct forces a separate shuffle.
    """
    join_key = F.struct(*keys)
    lookup_key = F.col("_key")
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    if how != "inner":
        return df.join(keyed_lookup_df, join_key == lookup_key, how).drop("_key")
    # Use a left join and a filter: an inner join would let Spark broadcast ``df`` whenever its files look small.
    return (
        df.join(keyed_lookup_df, join_key == lookup_key, "left")
        .filter(join_key.eqNullSafe(lookup_key))
        .drop("_key")
    )


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is within the limit; otherwise hint a sort-merge join."""
    return (
        F.broadcast(narrow_df)
        if row_count <= MAX_BROADCAST_ROWS
        else disable_broadcast(narrow_df)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for use when both sides grow with the daily tables.

    Those tables compress to a few bytes per row, so Spark's file size estimate would treat millions of
    rows as small enough to broadcast.
    """
    return df.hint("merge")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before it fans out; AQE would otherwise coalesce it."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repeat_rows(
    df: DataFrame, count_col: str = "copies", chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, generating at most ``chunk_size`` copies at a time in each task."""
    chunks_df = df.filter(f"{count_col} > 0").withColumn(
        "_done", F.expr(f"explode(sequence(0, {count_col} - 1, {chunk_size}))")
    )
    return (
        spread(chunks_df, *chunks_df.columns)
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1, least({count_col} - _done, {chunk_size})))"),
        )
        .drop(count_col, "_done", "_copy")
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **values: Operand,
) -> DataFrame:
    """Add a running sum of each of ``values`` per ``group_cols``, without forcing each group into one task.

    Rows are range-partitioned evenly by the sort order. Running sums are computed within each partition,
    then offset by the group's total from preceding partitions. ``order_cols`` must have no ties within a group.
    """
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partial_sums_df.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *group_cols,
            "_slice",
            F.count("*").over(preceding_window).alias("_earlier_slices"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in values)
            ).alias("_carried"),
        )
        .filter("_earlier_slices > 0")
    )
    # Safe to broadcast: only a partition's first group can start earlier, so there is at most one row per partition.
    return (
        join_skewed_lookup(
            partial_sums_df, F.broadcast(offsets_df), [*group_cols, "_slice"], "left"
        )
        .withColumns(
            {name: F.col(name) + or_zero(f"_carried.{name}") for name in values}
        )
        .drop("_slice", "_earlier_slices", "_carried")
    )
