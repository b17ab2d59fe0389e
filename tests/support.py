"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.queries import load_expected_sql
from shelfcast.sources.schemas import INPUT_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs are executed like large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(result: DataFrame) -> int:
    """Return the number of shuffle records written when ``result`` was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(
        result._jdf.queryExecution().executedPlan().executedPlan()
    )


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows``. Dates and timestamps may be given as ISO strings."""
    arrow_schema = to_arrow_schema(schema)
    parsers = {
        pa.date32(): date.fromisoformat,
        pa.timestamp("us"): datetime.fromisoformat,
    }
    records = [
        {
            field.name: (
                parsers.get(field.type, str)(value) if isinstance(value, str) else value
            )
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is an input table name or a DDL string."""
    struct = (
        INPUT_SCHEMAS[schema] if schema in INPUT_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_arrow_table(struct, rows), struct)


def append_parquet_files(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_folder.iterdir()))
        pq.write_table(
            _arrow_table(INPUT_SCHEMAS[name], rows),
            table_folder / f"part-{part_number}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats are only used as tie-breakers, since their last digits may differ."""

    def sort_key(row: tuple) -> list:
        exact = [
            (
                (False, 0)
                if value is None
                else (True, 0 if isinstance(value, float) else value)
            )
            for value in row
        ]
        return [exact, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect and sort all rows, converting dates and timestamps to ISO strings."""
    return sort_rows(
        [str(value) if isinstance(value, date) else value for value in row]
        for row in _table_to_tuples(result.toArrow())
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, name: str, folder: str) -> int:
    """Assert that ``result`` matches the reference SQL ``name`` in columns, types and rows. Return the row count."""
    actual = result.toArrow()
    expected = connect_duckdb(folder).sql(load_expected_sql(name)).to_arrow_table()
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(_table_to_tuples(actual), _table_to_tuples(expected))
    return actual.num_rows


def list_data_files(folder: str) -> list[str]:
    """List the names of the current data files in a table or in one of its date partitions."""
    return sorted(
        path.name
        for path in Path(folder).rglob("part-*")
        if "_changes" not in path.parts
    )
