"""Transform store feeds (point-of-sale lines and stock messages) into rows of the daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_date_column, weekday
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup

SALE_KEY = ["sale_date", *SERIES_KEY]
REMAIN_KEY = ["remain_date", *SERIES_KEY]

_REQUIRED_LINE_COLUMNS = ["product_id", "quantity", "sold_at"]
IS_INVALID_LINE = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_LINE_COLUMNS)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the point-of-sale lines that have a product, quantity and timestamp, without deduplicating."""
    return lines.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_LINE_COLUMNS)
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the point-of-sale lines that fail validation, with the first applicable ``reason``."""
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"missing_{name}")
            for name in _REQUIRED_LINE_COLUMNS
        )
    )
    return lines.filter(IS_INVALID_LINE).withColumn("reason", reason)


def aggregate_lines_to_sales(
    distinct_lines: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate valid, deduplicated lines into daily sale rows, including any ``extra_aggregates``."""
    totals = distinct_lines.groupBy(
        F.to_date("sold_at").alias("sale_date"), *SERIES_KEY
    ).agg(F.sum("quantity").alias("sale_count"), *extra_aggregates)
    return totals.select(
        "sale_date", weekday("sale_date").alias("dw"), *totals.columns[1:]
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Validate and deduplicate raw point-of-sale lines, then sum units per series and day, net of returns."""
    return aggregate_lines_to_sales(
        filter_valid_lines(lines)
        .select("line_id", *SERIES_KEY, "sold_at", "quantity")
        .distinct()
    )


def replace_keys(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``stored``, replacing all existing rows for each matching ``key``."""
    return union_by_name(
        [join_skewed_lookup(stored, updates.select(*key), key, "left_anti"), updates]
    )


def book_sales(sale: DataFrame, additions: DataFrame) -> DataFrame:
    """Add daily totals to sale rows, producing one row per affected key and leaving other rows unchanged.

    On affected rows, ``outcome`` is 'updated' if the key existed before any additions were applied
    and 'inserted' otherwise. It is null on all other rows.
    """
    if "outcome" not in sale.columns:
        sale = sale.withColumn("outcome", F.lit(None).cast("string"))
    matched, unmatched = (
        join_skewed_lookup(sale, additions.select(SALE_KEY), SALE_KEY, how)
        for how in ("semi", "anti")
    )
    key_existed = F.expr("bool_or(outcome IS DISTINCT FROM 'inserted')")
    upserted = (
        union_by_name([matched, additions.withColumn("outcome", F.lit("inserted"))])
        .groupBy(*SALE_KEY)
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.when(key_existed, "updated").otherwise("inserted").alias("outcome"),
        )
        .withColumn("dw", weekday("sale_date"))
    )
    return union_by_name([unmatched, upserted])


def _validate_messages(messages: DataFrame) -> DataFrame:
    reason = """
        CASE WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN remain_count IS NULL THEN 'missing_remain_count'
             WHEN remain_count < 0 THEN 'negative_remain_count'
             WHEN remain_date IS NULL THEN 'unreadable_remain_day' END
    """
    return messages.withColumn(
        "remain_date", parse_date_column("remain_day")
    ).withColumn("reason", F.expr(reason))


def filter_valid_counts(messages: DataFrame) -> DataFrame:
    """Return the stock messages that have a product, a parseable date and a non-negative count."""
    return (
        _validate_messages(messages)
        .filter("reason IS NULL")
        .select(*REMAIN_KEY, "remain_count", "message_id", "received_at")
    )


def filter_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the raw stock messages that fail validation, with the first applicable ``reason``."""
    return _validate_messages(messages).filter("reason IS NOT NULL").drop("remain_date")


def newest(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("received_at", "message_id"),
) -> DataFrame:
    """Return the latest row per ``key`` by ``order``, using aggregation to reduce hot keys before the shuffle."""
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_columns)).alias("winner")
    )
    return latest.select(*key, "winner.*").select(rows.columns)
