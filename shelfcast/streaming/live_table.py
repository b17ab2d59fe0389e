"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.operators.series import union_by_name
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import BIGINT, extend_schema
from shelfcast.sources.scratch import short_lived_scratch
from shelfcast.sources.table import Table

# Changing this requires rebuilding every table that is partitioned by store bucket.
STORE_BUCKETS = 64


class LiveTable(ABC):
    """A streaming job that updates the table ``<target>/<name>`` as new files arrive in its ``feeds``.

    Its checkpoint and state are stored in ``<target>/streams/<name>``. Spark replays an interrupted
    micro-batch, so :meth:`update` must be idempotent.
    """

    name: ClassVar[str]
    # The columns to read from each feed. Spark cannot prune columns across a micro-batch boundary.
    feeds: ClassVar[Mapping[str, Sequence[str]]]
    schema: ClassVar[StructType]
    split_by: ClassVar[tuple[str, ...]] = ()
    # Internal columns that are stored for the job's own use and dropped by read().
    bookkeeping: ClassVar[tuple[str, ...]] = ()

    def __init__(self, database: Database) -> None:
        self.database = database
        self.table = database.output(self.name, self.schema, *self.split_by)

    @abstractmethod
    def update(self, batch_id: int, **feed_dfs: DataFrame) -> None:
        """Apply one micro-batch, passed as one DataFrame per feed, to the table."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query. ``every`` is the trigger interval, such as "15 minutes"; None stops once caught up."""
        streams = (
            self.database.feed(feed, files_per_batch).select(
                *columns, F.lit(feed).alias("feed")
            )
            for feed, columns in self.feeds.items()
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            union_by_name(streams)
            .writeStream.foreachBatch(self._on_batch)
            .option(
                "checkpointLocation", self.database.path_of(self.state("checkpoint"))
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run and return the table."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read().drop(*self.bookkeeping)

    def state(self, state_name: str) -> str:
        return f"streams/{self.name}/{state_name}"

    def journal(self, state_name: str, schema: StructType, date_column: str) -> Table:
        """Return a state table partitioned by date and ``batch`` ID, so a retry overwrites the earlier attempt."""
        return self.database.output(
            self.state(state_name),
            extend_schema(schema, batch=BIGINT),
            date_column,
            "batch",
        )

    def arrivals(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Split a micro-batch by feed for :meth:`update`. Each action on a result scans the new files of all feeds."""
        return {
            feed: batch_df.filter(F.col("feed") == feed).select(*columns)
            for feed, columns in self.feeds.items()
        }

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.database.spark):
            self.update(batch_id, **self.arrivals(batch_df))


def store_bucket() -> Column:
    """Return the hash bucket of a row's store, for tables where a batch rewrites only the affected stores."""
    return F.pmod(F.hash("branch_id"), F.lit(STORE_BUCKETS))


def make_additive_merge(*measures: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a merge function for :meth:`Table.merge` that sums ``measures``, grouping by all other columns."""

    def sum_measures(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
        key_cols = [name for name in existing_df.columns if name not in measures]
        return (
            existing_df.unionByName(updates)
            .groupBy(*key_cols)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    return sum_measures
