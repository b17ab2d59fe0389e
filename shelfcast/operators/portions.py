"""Partition sizing based on row counts.

Spark sizes tasks by compressed bytes. A row of a daily table takes two or three bytes compressed, but a hundred or more
in an aggregation or a sort, so a task of the default size would need gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per task.
TASK_ROWS = 500_000

# A shuffle into more partitions than this buffers rows in memory, so tasks grow up to fivefold before more are added.
_SHUFFLE_BYPASS_THRESHOLD = 200
_MAX_GROWTH_FACTOR = 5

# Rows are counted per hash bucket of their keys, which bounds the aggregation and the result collected to the driver.
_NUM_BUCKETS = 4096

# Date slices are hash-partitioned across tasks, which is only balanced if each task gets several.
_SLICES_PER_TASK = 4


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    ideal_task_count = ceil(row_count / TASK_ROWS)
    return max(
        min(ideal_task_count, _SHUFFLE_BYPASS_THRESHOLD),
        ceil(ideal_task_count / _MAX_GROWTH_FACTOR),
    )


def _target_partition_count(rows: DataFrame, row_count: int) -> int:
    return max(
        estimate_task_count(row_count),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def deal(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash-partition up to ``row_count`` rows by ``keys``. Aggregations and windows on them need no further shuffle."""
    if row_count <= TASK_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(_target_partition_count(rows, row_count), *keys)


def deal_in_order(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Like :func:`deal`, but each task gets few values of the first key. Range partitioning costs an extra pass."""
    if row_count <= TASK_ROWS:
        return rows.repartition(keys[0])
    return rows.repartitionByRange(_target_partition_count(rows, row_count), *keys)


def repartition_by_date(
    rows: DataFrame, day: str, *keys: str, dates: DataFrame | None = None
) -> DataFrame:
    """Like :func:`deal`, but each task gets few dates and so writes few files. Large dates are split by ``keys``.

    If ``rows`` is expensive to count, pass the date column of its source data as the single-column DataFrame ``dates``.
    """
    date_counts = (
        (rows.select(day) if dates is None else dates)
        .toDF("day")
        .groupBy("day")
        .count()
    )
    row_count, max_rows_per_date = date_counts.selectExpr(
        "coalesce(sum(count), 0)", "max(count)"
    ).first()
    if row_count <= TASK_ROWS:
        return rows.repartition(day)
    num_partitions = _target_partition_count(rows, row_count)
    slices_per_date = ceil(
        _SLICES_PER_TASK * num_partitions * max_rows_per_date / row_count
    )
    return rows.repartition(
        num_partitions, day, F.pmod(F.xxhash64(*keys), F.lit(slices_per_date))
    )


def hint_shuffle_hash_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, or a sort-merge join if a ``lookup`` partition may not fit in memory."""
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lookup.hint(
        "shuffle_hash"
        if max_rows <= num_partitions * TASK_ROWS * _MAX_GROWTH_FACTOR
        else "merge"
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))


def is_skewed(rows: DataFrame, keys: Sequence[str], crowd: int) -> Column:
    """Flag rows whose ``keys`` hash bucket exceeds twice the mean size by over ``crowd`` rows. Triggers a count job."""
    bucket_sizes = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
    skew_threshold = crowd + 2 * sum(bucket_sizes.values()) / _NUM_BUCKETS
    return _hash_bucket(keys).isin(
        sorted(bucket for bucket, size in bucket_sizes.items() if size > skew_threshold)
    )


@dataclass(frozen=True)
class PartitionPlan:
    """A plan for partitioning ``row_count`` rows by ``keys``. ``hot`` lists the hash buckets too large for one task."""

    keys: Sequence[str]
    row_count: int
    hot: Sequence[int]
    how: Callable[..., DataFrame]

    @classmethod
    def of(
        cls, rows: DataFrame, *keys: str, how: Callable[..., DataFrame] = deal
    ) -> PartitionPlan:
        """Build a plan by counting ``rows`` per hash bucket, in one pass over their ``keys``."""
        bucket_sizes = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
        row_count = sum(bucket_sizes.values())
        hot_buckets = sorted(
            bucket
            for bucket, size in bucket_sizes.items()
            if size > TASK_ROWS + 2 * row_count / _NUM_BUCKETS
        )
        return cls(keys, row_count, hot_buckets, how)

    @property
    def is_hot(self) -> Column:
        """Whether a row's keys fall in a hot bucket."""
        return _hash_bucket(self.keys).isin(*self.hot)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition the counted rows, or a DataFrame derived from them, by the plan's keys."""
        return self.how(rows, self.row_count, *self.keys)

    def aggregate(
        self, rows: DataFrame, group: Sequence[Column | str], *aggregates: Column
    ) -> DataFrame:
        """Compute ``rows.groupBy(*group).agg(*aggregates)`` for many small groups; ``group`` must include the keys.

        Spark's map-side partial aggregation would use a lot of memory for almost no reduction, so rows are repartitioned
        first. Only hot buckets are pre-aggregated before the shuffle, so that no task receives all rows of a hot key.
        """
        if not self.hot:
            return self.deal(rows).groupBy(*group).agg(*aggregates)
        is_hot = _hash_bucket(self.keys).isin(*self.hot)
        subsets = self.deal(rows.filter(~is_hot)), rows.filter(is_hot)
        return DataFrame.union(
            *(subset.groupBy(*group).agg(*aggregates) for subset in subsets)
        )
