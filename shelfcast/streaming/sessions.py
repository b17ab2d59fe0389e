"""Sessionize each store's sales to distinguish closures and till failures from slow days."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.functions.dates import time_slot_index, seconds_between
from shelfcast.operators.series import union_by_name
from shelfcast.plans.intake import line_ledger
from shelfcast.sources.database import Database
from shelfcast.sources.ledger import Batch
from shelfcast.sources.schemas import BIGINT, DATE, MOMENT, schema_of
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.live_table import LiveTable


def aggregate_time_slots(distinct_lines: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each store's lines into time slots of ``gap_minutes``.

    A session boundary cannot fall within a slot, and even the busiest store is reduced to a few dozen
    rows per day to sort.
    """
    return (
        distinct_lines.groupBy(
            "branch_id", time_slot_index("sold_at", gap_minutes).alias("slot")
        )
        .agg(
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
            F.count("*").alias("line_count"),
        )
        .drop("slot")
    )


def merge_into_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge trading intervals that overlap or are at most ``gap_minutes`` apart into sessions."""
    branch_window = Window.partitionBy("branch_id").orderBy(
        "first_sold_at", "last_sold_at"
    )
    previous_max_end = F.max("last_sold_at").over(
        branch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_sold_at") > previous_max_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        intervals.withColumn("breaks", is_new_session)
        .withColumn("session", F.count_if("breaks").over(branch_window))
        .groupBy("branch_id", "session")
        .agg(
            F.min("first_sold_at").alias("first_sold_at"),
            F.max("last_sold_at").alias("last_sold_at"),
            F.sum("line_count").alias("line_count"),
        )
        .withColumn("previous_sold_at", F.lag("last_sold_at").over(branch_window))
    )


class TradingSessions(LiveTable):
    """One row per store and session, partitioned by the ``day`` on which the session ended.

    A session ends after more than ``gap_minutes`` of inactivity. A late-arriving line may extend a session
    or merge two, so each batch recomputes the partitions from its earliest line onward.
    """

    name = "trading_sessions"
    feeds = {"till_line": ["line_id", "sold_at", "branch_id"]}
    schema = schema_of(
        branch_id=BIGINT,
        first_sold_at=MOMENT,
        last_sold_at=MOMENT,
        line_count=BIGINT,
        silence_seconds=BIGINT,
        previous_sold_at=MOMENT,
        day=DATE,
    )
    split_by = ("day",)
    bookkeeping = ("previous_sold_at", "day")

    def __init__(self, database: Database, gap_minutes: int = 30) -> None:
        super().__init__(database)
        self.gap_minutes = validate_integer(gap_minutes, "gap_minutes", at_least=1)
        self.ledger = line_ledger(database, self.state("lines"), ["branch_id"])

    def update(self, batch_id: int, till_line: DataFrame) -> None:
        self.ledger.admit(till_line.filter("sold_at IS NOT NULL"))
        for batch in self.ledger.unbooked(self.table):
            self._book(batch)

    def _book(self, batch: Batch) -> None:
        intervals, affected_dates, unaffected_dates = (
            aggregate_time_slots(batch.rows, self.gap_minutes),
            [],
            [],
        )
        if stored_dates := self.table.dates():
            intervals = materialize(intervals)
            earliest_date_df = intervals.selectExpr(
                f"string(date(min(first_sold_at) - INTERVAL {self.gap_minutes} MINUTES))"
            )
            earliest_date = earliest_date_df.first()[0]
            split_index = (
                len(stored_dates)
                if earliest_date is None
                else bisect_left(stored_dates, earliest_date)
            )
            unaffected_dates, affected_dates = (
                stored_dates[:split_index],
                stored_dates[split_index:],
            )

        def rebuild_sessions(existing: DataFrame) -> DataFrame:
            sessions = merge_into_sessions(
                union_by_name([existing, intervals]), self.gap_minutes
            )
            if unaffected_dates:
                sessions = sessions.join(
                    self._last_sales_before(existing, intervals, unaffected_dates),
                    "branch_id",
                    "left",
                )
                sessions = sessions.withColumn(
                    "previous_sold_at", F.coalesce("previous_sold_at", "last_before")
                )
            gap_seconds = seconds_between("previous_sold_at", "first_sold_at")
            return sessions.withColumns(
                {"silence_seconds": gap_seconds, "day": F.to_date("last_sold_at")}
            )

        self.table.rewrite(affected_dates, rebuild_sessions, batch.name)

    def _last_sales_before(
        self,
        affected_sessions: DataFrame,
        intervals: DataFrame,
        unaffected_dates: list[str],
    ) -> DataFrame:
        """Return each store's last sale time in the ``unaffected_dates`` partitions.

        A store's first affected session already holds this in ``previous_sold_at``. The unaffected partitions
        are read only for stores without such a session, such as a store reopening after a refit.
        """
        known_last_sales = affected_sessions.groupBy("branch_id").agg(
            F.expr("min_by(previous_sold_at, first_sold_at) AS last_before")
        )
        unmatched_branches = (
            intervals.select("branch_id")
            .distinct()
            .join(known_last_sales, "branch_id", "left_anti")
        )
        if unmatched_branches.isEmpty():
            return known_last_sales
        older_sessions = self.table.read(unaffected_dates).join(
            unmatched_branches, "branch_id", "left_semi"
        )
        return known_last_sales.union(
            older_sessions.groupBy("branch_id").agg(F.max("last_sold_at"))
        )
