"""Ingestion jobs for the store feeds: till lines and stock counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.operators.feeds import (
    REMAIN_KEY,
    book_sales,
    daily_sales,
    filter_invalid_messages,
    newest,
    replace_keys,
    aggregate_lines_to_sales,
    filter_invalid_lines,
    filter_valid_lines,
    filter_valid_counts,
)
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.sources.database import Database
from shelfcast.sources.ledger import Ledger
from shelfcast.sources.schemas import INPUT_SCHEMAS, STRING, extend_schema
from shelfcast.sources.table import Table


def line_ledger(
    database: Database, name: str, columns: Sequence[str] = (*SERIES_KEY, "quantity")
) -> Ledger:
    """Return a job's ledger of processed till lines (ID, timestamp and ``columns``), partitioned by sale date."""
    schema = StructType(
        [
            INPUT_SCHEMAS["till_line"][column]
            for column in ("line_id", "sold_at", *columns)
        ]
    )
    return Ledger(database.spark, database.path_of(name), schema, "line_id", "sold_at")


def feed_quarantine(database: Database, name: str, feed_name: str) -> Ledger:
    """Return a job's deduplicated ledger of rows rejected from ``feed_name``, partitioned by arrival date."""
    schema = extend_schema(INPUT_SCHEMAS[feed_name], reason=STRING)
    return Ledger(
        database.spark,
        database.path_of(f"quarantine/{name}"),
        schema,
        schema.names[0],
        "received_at",
    )


def store_daily_sales(database: Database) -> Table:
    """Aggregate all till lines into the ``daily_sales`` table and quarantine invalid lines."""
    lines = database["till_line"]
    database.save("quarantine/daily_sales", filter_invalid_lines(lines).distinct())
    return database.save("daily_sales", daily_sales(lines), "sale_date")


def book_till_lines(
    database: Database,
    lines: DataFrame | None = None,
    *,
    unusable: DataFrame | None = None,
) -> Table:
    """Merge till lines (by default all of ``till_line``) into the ``sale`` table.

    Only date partitions with new lines are rewritten. The merge is idempotent: previously booked lines are skipped.
    If the invalid lines have already been identified, pass them as ``unusable`` to avoid an extra scan of ``lines``.
    """
    lines = database["till_line"] if lines is None else lines
    feed_quarantine(database, "booking", "till_line").admit(
        filter_invalid_lines(lines if unusable is None else unusable)
    )
    ledger = line_ledger(database, "booked_lines")
    sale_table = database.table("sale")
    ledger.admit(filter_valid_lines(lines))
    for batch in ledger.unbooked(sale_table):
        sale_table.merge(aggregate_lines_to_sales(batch.rows), book_sales, batch.name)
    return sale_table


def filter_unbooked_lines(database: Database, lines: DataFrame) -> DataFrame:
    """Return the valid ``lines`` that :func:`book_till_lines` has not yet merged into ``sale``."""
    return line_ledger(database, "booked_lines").not_booked_in(
        database.table("sale"), filter_valid_lines(lines)
    )


def merge_stock_counts(database: Database, messages: DataFrame | None = None) -> Table:
    """Upsert stock messages (by default all of ``stock_message``) into the ``remain`` table.

    The latest count for each series and date replaces the stored rows, even if an earlier run ingested that count.
    """
    messages = database["stock_message"] if messages is None else messages
    feed_quarantine(database, "stock_counts", "stock_message").admit(
        filter_invalid_messages(messages)
    )
    get_latest = partial(newest, key=REMAIN_KEY)

    def upsert_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return replace_keys(
            existing_df,
            get_latest(
                union_by_name(
                    [existing_df.filter("message_id IS NOT NULL"), updates_df]
                )
            ),
            REMAIN_KEY,
        )

    remain_table = database.table("remain")
    remain_table.merge(get_latest(filter_valid_counts(messages)), upsert_counts)
    return remain_table
