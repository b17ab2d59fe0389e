"""Output tables stored as plain date-partitioned Parquet, compatible with any Parquet reader."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.arguments import ALL_STORES_SCOPE, Day, Scope
from shelfcast.sources.folder import Folder
from shelfcast.sources.publisher import Publisher
from shelfcast.sources.scratch import materialize


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list[str]:
    """Collect the distinct dates in ``df`` as partition value strings. The date range bounds the result size."""
    dates_df = df.select(date_column).toDF("day").dropna().distinct()
    return sorted(
        row.day for row in dates_df.select(F.col("day").cast("string")).collect()
    )


def date_filter(date_column: str, dates: Iterable[Day]) -> Column:
    """Build a predicate on the given dates that Spark can push down to the scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(map(str, dates)))
    return (
        F.expr(f"{date_column} IN ({date_literals})") if date_literals else F.lit(False)
    )


class Table:
    """A Parquet table partitioned by the ``partition_by`` columns, the first of which is a date.

    A table with no dates and no ``seed`` may use a bucket number in place of the date. Until its first
    write, a table returns the rows of ``seed``, if given; that write then also persists the unmodified
    dates. Every write is atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        seed: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.split_by = tuple(partition_by)
        self.files = Publisher(Folder(spark, path), self._pattern())
        self._seed = seed

    @property
    def date_column(self) -> str:
        return self.split_by[0]

    def dates(self) -> list[str]:
        """Return the sorted dates that have a partition."""
        entries_by_base_path = self.files.locate(f"{self.date_column}=*")
        return sorted(
            {
                entry.partition("=")[2]
                for entries in entries_by_base_path.values()
                for entry in entries
            }
        )

    def read(
        self, dates: Collection[Day] | None = None, **partition_values: object
    ) -> DataFrame:
        """Read the table. If ``dates`` or ``partition_values`` are given, only matching partitions are listed."""
        if self._is_seeded():
            seed_df = self._conform(self._seed())
            return (
                seed_df
                if dates is None
                else seed_df.filter(date_filter(self.date_column, dates))
            )
        reader = self.spark.read.schema(self.schema)
        dfs = [
            reader.option("basePath", base_path).parquet(
                *(f"{base_path}/{entry}" for entry in entries)
            )
            for base_path, entries in self.files.locate(
                self._pattern(dates, **partition_values)
            ).items()
            if entries
        ]
        return self._conform(
            reduce(DataFrame.union, dfs) if dfs else self.spark.range(1).limit(0)
        )

    def overwrite(
        self, df: DataFrame, commit_name: str | None = None, *, arranged: bool = False
    ) -> None:
        """Overwrite the whole table. Set ``arranged`` to skip the rebalance if ``df`` has few dates per task."""
        self._publish(df, None, commit_name, arranged)

    def put(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._publish(df, (), None)

    def rewrite(
        self,
        dates: Collection[Day],
        transform: Callable[[DataFrame], DataFrame],
        commit_name: str | None = None,
    ) -> None:
        """Rewrite the partitions for ``dates`` by applying ``transform`` to their rows. Other dates are unchanged."""
        self.files.recover()
        df = transform(self.read(dates))
        if self._is_seeded():
            df = self._conform(df).union(
                self.read().filter(~date_filter(self.date_column, dates))
            )
        self._publish(df, self.files.folder.glob(self._pattern(dates)), commit_name)

    def replace(
        self, dates: Collection[Day], df: DataFrame, scope: Scope = ALL_STORES_SCOPE
    ) -> None:
        """Replace the rows matching ``scope`` on ``dates`` with ``df``. An empty ``df`` just deletes them."""
        self.rewrite(
            dates,
            lambda existing_df: existing_df.filter(~scope.condition()).union(
                self._conform(df)
            ),
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit_name: str | None = None,
    ) -> None:
        """Rewrite the date partitions present in ``updates`` as ``merge_fn(existing rows, updates)``.

        If the table has no seed and has never been written, ``updates`` is written without merging.
        """
        if self._seed is None and not self.files.is_published():
            self.overwrite(updates, commit_name)
            return
        updates = materialize(self._conform(updates))
        self.rewrite(
            collect_distinct_dates(updates, self.date_column),
            lambda df: merge_fn(df, updates),
            commit_name,
        )

    def _publish(
        self,
        df: DataFrame,
        replacing: Iterable[str] | None,
        commit_name: str | None,
        arranged: bool = False,
    ) -> None:
        df = self._conform(df)
        if self.split_by and not arranged:
            # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
            df = df.hint("rebalance", self.date_column)
        self.files.publish(
            df.write.partitionBy(*self.split_by).parquet,
            replacing=replacing,
            name=commit_name,
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the table schema, filling missing columns with nulls."""
        input_types = {field.name: field.dataType for field in df.schema}

        def build_select_expr(field: StructField) -> str:
            quoted_name = "`" + field.name.replace("`", "``") + "`"
            if input_types.get(field.name) == field.dataType:
                return quoted_name
            value = quoted_name if field.name in input_types else "NULL"
            return f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted_name}"

        return df.selectExpr(*map(build_select_expr, self.schema))

    def _is_seeded(self) -> bool:
        return self._seed is not None and not self.files.is_published()

    def _pattern(self, dates: Collection[Day] | None = None, **values: object) -> str:
        """Build a glob for the leaf partition directories, restricted to ``dates`` and ``values`` if given."""
        if dates is not None:
            values[self.date_column] = (
                "{" + ",".join(sorted(set(map(str, dates)))) + "}"
            )
        return "/".join(f"{name}={values.get(name, '*')}" for name in self.split_by)
