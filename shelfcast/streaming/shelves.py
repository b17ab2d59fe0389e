"""Streaming inventory tables that combine stock messages and till lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import at_least_zero, or_zero
from shelfcast.functions.dates import time_slot_index, seconds_between
from shelfcast.operators.feeds import newest, filter_valid_lines, filter_valid_counts
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup, disable_broadcast
from shelfcast.plans.intake import line_ledger
from shelfcast.sources.database import Database
from shelfcast.sources.ledger import Batch
from shelfcast.sources.schemas import BIGINT, DATE, INT, MOMENT, schema_of
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import collect_distinct_dates
from shelfcast.streaming.live_table import LiveTable, store_bucket


class LiveStock(LiveTable):
    """Current stock per series: the latest reported count minus the units sold on later days.

    The table is partitioned by store bucket, and a batch rewrites only the partitions it has rows for.
    """

    name = "live_stock"
    feeds = {
        "stock_message": [
            "message_id",
            *SERIES_KEY,
            "remain_day",
            "remain_count",
            "received_at",
        ],
        "till_line": ["line_id", "sold_at", *SERIES_KEY, "quantity"],
    }
    schema = schema_of(
        branch_id=BIGINT,
        product_id=BIGINT,
        remain_date=DATE,
        remain_count=INT,
        sold_since=BIGINT,
        stock=BIGINT,
        received_at=MOMENT,
        message_id=BIGINT,
        store_bucket=INT,
    )
    split_by = ("store_bucket",)
    bookkeeping = ("received_at", "message_id", "store_bucket")

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        self.ledger = line_ledger(database, self.state("lines"))

    def update(
        self, batch_id: int, stock_message: DataFrame, till_line: DataFrame
    ) -> None:
        self.ledger.admit(filter_valid_lines(till_line))
        counts = filter_valid_counts(stock_message)
        for batch in self.ledger.unbooked(self.table):
            affected_buckets = collect_distinct_dates(
                counts.select("branch_id").union(batch.rows.select("branch_id")),
                store_bucket(),
            )
            self.table.rewrite(
                affected_buckets,
                partial(self._advance, counts=counts, batch=batch),
                batch.name,
            )

    def _advance(
        self, existing: DataFrame, counts: DataFrame, batch: Batch
    ) -> DataFrame:
        """Add the batch's sales to series with an unchanged count, and recompute series with a newer count."""
        # Incoming counts have a null sold_since, so the existing row takes precedence over a redelivered count.
        order_columns = ["remain_date", "received_at", "message_id", "sold_since"]
        latest_counts = materialize(
            newest(union_by_name([existing, counts]), SERIES_KEY, order_columns)
        )
        lines = batch.rows
        if batch.number > 0:
            min_recount_date = (
                latest_counts.filter("sold_since IS NULL")
                .selectExpr("string(min(remain_date))")
                .first()[0]
            )
            later_dates = [
                day
                for day in self.ledger.table.dates()
                if min_recount_date and day > min_recount_date
            ]
            lines = lines.union(
                self.ledger.table.read(later_dates).filter(
                    F.col("batch") < batch.number
                )
            )
        is_unapplied_sale = (
            f"day > remain_date AND (batch = {batch.number} OR sold_since IS NULL)"
        )
        unapplied_sales = (
            lines.groupBy(*SERIES_KEY, "day", "batch")
            .agg(F.sum("quantity").alias("quantity"))
            .join(disable_broadcast(latest_counts), SERIES_KEY)
            .filter(is_unapplied_sale)
            .groupBy(*SERIES_KEY)
            .agg(F.sum("quantity").alias("newly_sold"))
        )
        return (
            latest_counts.join(unapplied_sales, SERIES_KEY, "left")
            .withColumn("sold_since", or_zero("sold_since") + or_zero("newly_sold"))
            .withColumn(
                "stock", at_least_zero(F.col("remain_count") - F.col("sold_since"))
            )
            .withColumn("store_bucket", store_bucket())
        )


def with_next_sale(
    reports: DataFrame, sales: DataFrame, slot_minutes: int = 10
) -> DataFrame:
    """Add ``next_sold_at``: the first of the series' ``sales`` strictly after the report's ``received_at``.

    This is a forward as-of join. Reports and sales are unioned and sorted within short time slots, falling
    back to the first sale of any later slot. A skewed series therefore needs neither a many-to-many join
    nor a sort in a single task.
    """
    sales = join_skewed_lookup(
        sales, reports.select(SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    events = materialize(
        union_by_name([reports, sales.select(*SERIES_KEY, "sold_at").distinct()])
        .withColumn("moment", F.coalesce("received_at", "sold_at"))
        .withColumn("slot", time_slot_index("moment", slot_minutes))
    )
    # In descending time order, a report sorts before a sale with the same timestamp, so its frame excludes that sale.
    slot_window = Window.partitionBy(*SERIES_KEY, "slot").orderBy(
        F.desc("moment"), F.asc_nulls_first("sold_at")
    )
    later_slots_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_sale_after_slot = (
        events.groupBy(*SERIES_KEY, "slot")
        .agg(F.min("sold_at").alias("first_in_slot"))
        .select(
            *SERIES_KEY,
            "slot",
            F.min("first_in_slot").over(later_slots_window).alias("first_beyond"),
        )
    )
    return (
        events.withColumn("next_in_slot", F.min("sold_at").over(slot_window))
        .filter("received_at IS NOT NULL")
        .join(disable_broadcast(next_sale_after_slot), [*SERIES_KEY, "slot"])
        .select(
            *reports.columns,
            F.coalesce("next_in_slot", "first_beyond").alias("next_sold_at"),
        )
    )


class StockoutRecovery(LiveTable):
    """Every out-of-stock report with the series' next sale, if there was one within 24 hours.

    Reports are partitioned by the ``day`` they were received. An unmatched report can still be matched
    by late-arriving lines.
    """

    name = "back_on_shelf"
    feeds = {
        "stock_message": ["message_id", *SERIES_KEY, "remain_count", "received_at"],
        "till_line": ["sold_at", *SERIES_KEY, "quantity"],
    }
    schema = schema_of(
        message_id=BIGINT,
        branch_id=BIGINT,
        product_id=BIGINT,
        received_at=MOMENT,
        first_sold_at=MOMENT,
        wait_seconds=BIGINT,
        day=DATE,
    )
    split_by = ("day",)
    bookkeeping = ("day",)

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        sale_event_schema = schema_of(
            branch_id=BIGINT, product_id=BIGINT, sold_at=MOMENT, day=DATE
        )
        self.sales = self.journal("sales", sale_event_schema, "day")

    def update(
        self, batch_id: int, stock_message: DataFrame, till_line: DataFrame
    ) -> None:
        sale_lines = filter_valid_lines(till_line).filter("quantity > 0")
        self.sales.put(
            sale_lines.withColumns(
                {"day": F.to_date("sold_at"), "batch": F.lit(batch_id)}
            )
        )
        new_sales = self.sales.read(batch=batch_id)
        report_columns = ["message_id", *SERIES_KEY, "received_at", "day"]
        new_reports = materialize(
            stock_message.filter("remain_count = 0 AND product_id IS NOT NULL")
            .withColumn("day", F.to_date("received_at"))
            .select(report_columns)
            .distinct()
        )

        def collect_dates_with_offset(df: DataFrame, offset: int) -> list[str]:
            return collect_distinct_dates(
                df.select("day").distinct(),
                F.explode(F.array("day", F.date_add("day", offset))),
            )

        earlier_sales = self.sales.read(
            collect_dates_with_offset(new_reports, 1)
        ).filter(F.col("batch") != batch_id)

        def match_reports_to_sales(existing: DataFrame) -> DataFrame:
            reports = (
                union_by_name([existing, new_reports])
                .groupBy(report_columns)
                .agg(F.min("first_sold_at").alias("first_sold_at"))
            )
            next_sale_within_24h = F.expr(
                "if(next_sold_at <= received_at + INTERVAL 24 HOURS, next_sold_at, NULL)"
            )
            return (
                with_next_sale(reports, new_sales.union(earlier_sales))
                .withColumn(
                    "first_sold_at", F.least("first_sold_at", next_sale_within_24h)
                )
                .withColumn(
                    "wait_seconds", seconds_between("received_at", "first_sold_at")
                )
            )

        self.table.rewrite(
            {
                *collect_dates_with_offset(new_sales, -1),
                *collect_distinct_dates(new_reports, "day"),
            },
            match_reports_to_sales,
        )
