"""Access to the input and output tables used by jobs."""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from shelfcast.arguments import BadArgument, validate_integer
from shelfcast.sources.folder import Folder
from shelfcast.sources.schemas import (
    DATE_COLUMN,
    INPUT_SCHEMAS,
    MANAGED_SCHEMAS,
    MOMENT,
    check_schema,
    extend_schema,
)
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.table import Table


@lru_cache(maxsize=128)
def _read_stored_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Infer the Parquet schema. This triggers a Spark job, so the result is cached until the path is modified."""
    schema = spark.read.parquet(path).schema
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "true":
        return schema
    # With NTZ inference disabled, Spark reports TIMESTAMP_NTZ columns as TIMESTAMP.
    return extend_schema(
        schema,
        **{field.name: MOMENT for field in schema if field.dataType == TimestampType()},
    )


class Database:
    """Catalog of the input tables in the read-only ``source`` directory and the job output in ``target``.

    Each input is ``<source>/<name>.parquet``, either a file or a directory of files. Once a job has modified
    a planning table, it is stored in ``<target>/<name>`` and ``database[name]`` reads that version.
    """

    def __init__(
        self, spark: SparkSession, source: str, target: str | None = None
    ) -> None:
        self.spark = spark
        self.source = Folder(spark, source)
        self.target = None if target is None else str(target).rstrip("/")

    @classmethod
    def trial(cls, spark: SparkSession, source: str) -> Database:
        """Create a database whose jobs write to a new scratch directory."""
        return cls(spark, source, new_scratch_path(spark))

    def __contains__(self, name: str) -> bool:
        return self.source.exists(f"{name}.parquet") or self._is_changed(name)

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current version of the table, selecting its declared columns."""
        if self._is_changed(name):
            return self.table(name).read().select(*INPUT_SCHEMAS[name].names)
        return self.given(name)

    def _is_changed(self, name: str) -> bool:
        return (
            self.target is not None
            and name in MANAGED_SCHEMAS
            and self.table(name).files.is_published()
        )

    def given(self, name: str) -> DataFrame:
        """Read the original table from ``source``. Raise if a column is missing or has the wrong type."""
        self._check(name)
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.source.path_of(f"{name}.parquet")
        )
        return df.selectExpr(*INPUT_SCHEMAS[name].names)

    def feed(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream: existing files first, then new files as they arrive."""
        relative_path = f"{name}.parquet"
        is_file = self.source.is_file(relative_path)
        if is_file or self.source.count(f"{relative_path}/[^_.]*"):
            self._check(name)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option(
                "maxFilesPerTrigger",
                validate_integer(files_per_batch, "files_per_batch", at_least=1),
            )
        # The file stream source accepts a directory or a glob, but not a plain file path.
        stream_df = reader.parquet(
            self.source.path_of(f"{{{relative_path}}}" if is_file else relative_path)
        )
        return stream_df.selectExpr(*INPUT_SCHEMAS[name].names)

    def _check(self, name: str) -> None:
        if name not in INPUT_SCHEMAS:
            raise BadArgument(
                f"unknown table {name!r}; the tables are {', '.join(INPUT_SCHEMAS)}"
            )
        relative_path = f"{name}.parquet"
        path = self.source.path_of(relative_path)
        if not self.source.exists(relative_path):
            raise FileNotFoundError(f"table {name} is not at {path}")
        check_schema(
            name,
            _read_stored_schema(
                self.spark, path, self.source.modified_at(relative_path)
            ),
        )

    def path_of(self, name: str) -> str:
        if self.target is None:
            raise BadArgument(
                "this job writes tables, so the database needs a target folder"
            )
        return f"{self.target}/{name}"

    def table(self, name: str) -> Table:
        """Return a writable planning table, seeded from ``source`` if it exists there."""
        seed = (
            partial(self.given, name) if self.source.exists(f"{name}.parquet") else None
        )
        partition_by = [DATE_COLUMN[name]] if name in DATE_COLUMN else []
        return Table(
            self.spark, self.path_of(name), MANAGED_SCHEMAS[name], partition_by, seed
        )

    def output(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return an output table in ``target``. Use :meth:`table` for planning tables."""
        return Table(self.spark, self.path_of(name), schema, partition_by)

    def save(
        self, name: str, df: DataFrame, *partition_by: str, arranged: bool = False
    ) -> Table:
        """Overwrite the output table ``name`` with ``df``. See :meth:`Table.overwrite`."""
        table = self.output(name, df.schema, *partition_by)
        table.overwrite(df, arranged=arranged)
        return table
