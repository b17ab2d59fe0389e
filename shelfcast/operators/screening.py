"""Row-level data quality validation for the planning tables.

Each row's ``verdict`` is the first of these that applies:

- ``null_value``: a column is null.
- ``bad_value``: an empty box, a negative stock or shipment, or a weekday that does not match the date.
- ``unknown_id``: a store, product or box type that is missing from its dimension table.
- ``conflict``: otherwise valid rows for the same series and day have different counts.
- ``repeat``: a duplicate of a loaded row.
- ``loaded``: none of the above.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.portions import (
    PartitionPlan,
    deal,
    hint_shuffle_hash_if_small,
    estimate_task_count,
)
from shelfcast.operators.series import SERIES_KEY
from shelfcast.operators.skew import join_skewed_lookup, repeat_rows
from shelfcast.sources.schemas import COUNT_COLUMN, DATE_COLUMN

_INVALID_VALUE_PREDICATES = {
    "box_type": "count_of_units < 1",
    "sale": "dw <> weekday(sale_date) + 1",
    "remain": "remain_count < 0",
    "stored_sales_plan": "dw <> weekday(sale_plan_date) + 1",
    "stored_load_plan": "load_plan_box_count < 0",
}


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _value_error_reason(table_name: str, columns: Sequence[str]) -> Column:
    """Return the rejection reason for a row with null or invalid values, or null if its values are valid."""
    return F.when(_any_null(columns), "null_value").when(
        F.expr(_INVALID_VALUE_PREDICATES.get(table_name, "false")), "bad_value"
    )


def _deduplicate_with_counts(df: DataFrame, partition_plan: PartitionPlan) -> DataFrame:
    copies = F.count("*").alias("copies")
    if estimate_task_count(partition_plan.row_count) > 1:
        return partition_plan.aggregate(df, df.columns, copies)
    # A table this small fits in one task's memory, so there is no need to co-locate rows by key.
    return df.groupBy(*df.columns).agg(copies)


def _deduplicate_and_flag_conflicts(table_name: str, df: DataFrame) -> DataFrame:
    """Deduplicate a daily table, adding ``copies`` and a ``conflict`` flag where a series' counts for a day differ."""
    row_key = [DATE_COLUMN[table_name], *SERIES_KEY]
    partition_plan = PartitionPlan.of(df, *row_key)
    valid_count = F.when(
        _value_error_reason(table_name, df.columns).isNull(),
        F.col(COUNT_COLUMN[table_name]),
    )

    def find_conflicting_keys(subset_df: DataFrame) -> DataFrame:
        keys_df = subset_df.groupBy(*row_key).agg(
            (F.min(valid_count) < F.max(valid_count)).alias("conflict")
        )
        return hint_shuffle_hash_if_small(
            keys_df.filter("conflict"), partition_plan.row_count // 2
        )

    def flag_with_skew_join(subset_df: DataFrame) -> DataFrame:
        # Unlike a window, joining the flag back lets the rows of a hot key stay spread over several tasks.
        distinct_df = _deduplicate_with_counts(subset_df, partition_plan)
        return join_skewed_lookup(
            distinct_df, find_conflicting_keys(distinct_df), row_key, "left"
        )

    if estimate_task_count(partition_plan.row_count) <= 1:
        return flag_with_skew_join(df)
    # A plain join flags conflicts within the existing partitions, with no extra shuffle. Hot keys are excluded because
    # it cannot split them. Null keys are excluded because Spark would filter them from one side only, which would
    # prevent the two sides from reusing the same shuffle.
    is_hot_or_null_key = partition_plan.is_hot | _any_null(row_key)
    # Each task aggregates its rows once per join side, so size the partitions for twice the row count.
    partitioned_df = deal(
        df.filter(~is_hot_or_null_key), 2 * partition_plan.row_count, *row_key
    )
    flagged_df = (
        partitioned_df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .join(find_conflicting_keys(partitioned_df), row_key, "left")
    )
    return flagged_df.unionByName(flag_with_skew_join(df.filter(is_hot_or_null_key)))


def validate_table(
    table_name: str, df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each distinct row with its number of ``copies`` and the ``verdict`` for its first occurrence."""
    is_daily_table = table_name in DATE_COLUMN
    if is_daily_table:
        distinct_df = _deduplicate_and_flag_conflicts(table_name, df)
    else:
        distinct_df = _deduplicate_with_counts(df, PartitionPlan.of(df, *df.columns))
    # Check foreign keys last, since joining a dimension too large to broadcast loses the partitioning by row key.
    # This is safe because all rows with the same row key have the same IDs.
    has_unknown_id = F.lit(False)
    has_conflict = F.col("conflict")
    for name, dimension_df in dimensions.items():
        join_key = f"{name}_id"
        if name != table_name and join_key in df.columns:
            id_counts_df = dimension_df.selectExpr(
                join_key, f"count(*) OVER (PARTITION BY {join_key}) AS {name}_listings"
            )
            distinct_df = distinct_df.join(id_counts_df, join_key, "left")
            has_unknown_id |= F.col(f"{name}_listings").isNull()
            # A duplicate ID in the dimension fans out every row that references it, which counts as a conflict.
            has_conflict |= F.col(f"{name}_listings") > 1
    verdict = _value_error_reason(table_name, df.columns).when(
        has_unknown_id, "unknown_id"
    )
    if is_daily_table:
        verdict = verdict.when(has_conflict, "conflict")
    return distinct_df.select(
        *df.columns, "copies", verdict.otherwise("loaded").alias("verdict")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Expand ``validated_df`` into every rejected input row, including duplicates, with its verdict."""
    rejection_cols = {
        "copies": F.expr("copies - int(verdict = 'loaded')"),
        "verdict": F.expr("if(verdict = 'loaded', 'repeat', verdict)"),
    }
    return repeat_rows(validated_df.withColumns(rejection_cols))
