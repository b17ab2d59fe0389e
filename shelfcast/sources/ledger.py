"""Exactly-once processing of till lines and messages, regardless of duplicates or late arrival."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import BIGINT, DATE, extend_schema
from shelfcast.sources.table import Table, collect_distinct_dates

# Both the compaction interval, in batches, and the number of batch partitions a closed date needs to be compacted.
COMPACT_FROM = 8


class Batch(NamedTuple):
    """Rows appended to the ledger together. ``name`` is the commit name to use when applying them to a table."""

    number: int
    name: str
    rows: DataFrame


class Ledger:
    """A deduplicated log of all rows seen so far, partitioned by the date of ``time_column`` and by batch number.

    Duplicates are identical in all columns and so land in the same date partition. Deduplication
    therefore reads only the IDs for the dates in the incoming data. Unlike a watermark, this is exact
    for arbitrarily late data, and old dates stay cold on disk instead of in a state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        id_column: str,
        time_column: str,
    ):
        self.table = Table(
            spark, path, extend_schema(schema, day=DATE, batch=BIGINT), ("day", "batch")
        )
        self._columns = schema.names
        self._id = id_column
        self._time = time_column

    def admit(self, df: DataFrame) -> None:
        """Deduplicate ``df`` against the ledger and append the new rows as the next batch."""
        self.table.files.recover()
        batch_number = self.table.files.change_count()
        new_df = self._not_in_batches_before(
            batch_number, df.select(*self._columns)
        ).distinct()
        self.table.put(
            new_df.withColumns(
                {"day": F.to_date(self._time), "batch": F.lit(batch_number)}
            )
        )

    def unbooked(self, target: Table) -> Iterator[Batch]:
        """Yield the pending batches, oldest first: those with no commit of the same name in ``target``.

        This includes batches that an interrupted run appended but did not apply. Once all are applied,
        the ledger may be compacted.
        """
        target.files.recover()
        batch_count = self.table.files.change_count()
        for batch_number in range(self._booked_count(target), batch_count):
            if not self.table.files.has_change(f"compaction-{batch_number}"):
                yield Batch(
                    batch_number,
                    self._name(batch_number),
                    self.table.read(batch=batch_number),
                )
        if batch_count % COMPACT_FROM == 0:
            self.compact(target)

    def compact(self, target: Table) -> None:
        """Compact the closed dates that have accumulated many batch partitions.

        A date is closed if all its batches precede the last one applied to ``target``. Its rows are
        moved to batch 0, since deduplication only needs to know that they arrived earlier.
        """
        self.table.files.recover()
        batches_by_day = defaultdict(list)
        last_applied = self._booked_count(target) - 1
        for partition_path in self.table.files.entries():
            day, batch = (
                segment.partition("=")[2] for segment in partition_path.split("/")
            )
            batches_by_day[day].append(int(batch))
        closed_days = [
            day
            for day, ids in batches_by_day.items()
            if len(ids) >= COMPACT_FROM and max(ids) < last_applied
        ]
        if closed_days:
            commit_name = f"compaction-{self.table.files.change_count()}"
            self.table.rewrite(
                closed_days, lambda df: df.withColumn("batch", F.lit(0)), commit_name
            )

    def not_booked_in(self, target: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have not been applied to ``target`` yet."""
        return self._not_in_batches_before(self._booked_count(target), df)

    def _booked_count(self, target: Table) -> int:
        count = self.table.files.change_count()
        while count > 0 and not target.files.has_change(self._name(count - 1)):
            count -= 1
        return count

    def _not_in_batches_before(self, batch_number: int, df: DataFrame) -> DataFrame:
        if batch_number == 0:
            return df
        seen_df = self.table.read(
            collect_distinct_dates(df, F.to_date(self._time))
        ).filter(F.col("batch") < batch_number)
        # The semi join lets Spark broadcast a small input, which avoids shuffling the ledger.
        duplicate_ids_df = seen_df.select(self._id).join(
            df.select(self._id).distinct(), self._id, "left_semi"
        )
        return df.distinct().join(duplicate_ids_df, self._id, "left_anti")

    @staticmethod
    def _name(batch_number: int) -> str:
        return f"batch-{batch_number}"
