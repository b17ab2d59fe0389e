"""Tests for schema-enforced reads and crash-safe updates to stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast import BadArgument, Database, Scope
from shelfcast.queries.tables import table_preview
from shelfcast.sources.folder import Folder
from shelfcast.sources.ledger import Ledger
from shelfcast.sources.schemas import (
    BIGINT,
    INPUT_SCHEMAS,
    MOMENT,
    SchemaMismatchError,
    schema_of,
)
from shelfcast.sources.scratch import materialize, get_scratch_root
from shelfcast.sources.table import Table
from tests.small_chain import SMALL_CHAIN
from tests.support import list_data_files, create_df, sort_rows, collect_sorted_rows

INITIAL_ROWS = [
    ("2020-02-01", 1, 1, 10),
    ("2020-02-02", 1, 1, 20),
    ("2020-02-02", 2, 1, 21),
    ("2020-02-03", 1, 1, 30),
]
INSERTED_ROWS = [("2020-02-02", 1, 1, 99), ("2020-02-04", 1, 1, 40)]
EXPECTED_ROWS = [INITIAL_ROWS[0], INSERTED_ROWS[0], INITIAL_ROWS[2], INSERTED_ROWS[1]]


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a table seeded with INITIAL_ROWS. Each call simulates a new run."""

    def reopen() -> Table:
        return Table(
            spark, str(tmp_path / "table"), INPUT_SCHEMAS["remain"], ["remain_date"]
        )

    reopen().overwrite(create_df(spark, "remain", INITIAL_ROWS))
    return reopen


def replace_store_rows(table: Table) -> None:
    dates = ["2020-02-02", "2020-02-03", "2020-02-04"]
    table.replace(
        dates, create_df(table.spark, "remain", INSERTED_ROWS), Scope(branch_id=1)
    )


def test_replace_rewrites_only_affected_partitions_as_plain_parquet(spark, open_table):
    table = open_table()
    untouched_files = list_data_files(f"{table.path}/remain_date=2020-02-01")
    replace_store_rows(table)
    assert table.dates() == ["2020-02-01", "2020-02-02", "2020-02-04"]
    assert list_data_files(f"{table.path}/remain_date=2020-02-01") == untouched_files
    assert (
        collect_sorted_rows(spark.read.parquet(table.path).select(table.schema.names))
        == EXPECTED_ROWS
    )


@pytest.mark.parametrize("move", range(1, 7))
def test_replace_is_atomic_when_interrupted_at_any_step(open_table, stopped_at, move):
    with stopped_at("table", move):
        replace_store_rows(open_table())
    assert collect_sorted_rows(open_table().read()) == (
        INITIAL_ROWS if move == 1 else EXPECTED_ROWS
    )
    replace_store_rows(open_table())
    assert collect_sorted_rows(open_table().read()) == EXPECTED_ROWS


def test_interrupted_recovery_can_be_retried(open_table, stopped_at):
    with stopped_at("table", 3):
        replace_store_rows(open_table())
    with stopped_at("table", 3):
        open_table().files.recover()
    open_table().files.recover()
    assert collect_sorted_rows(open_table().read()) == EXPECTED_ROWS


def test_task_failure_leaves_table_unchanged(open_table):
    with pytest.raises(Exception, match="lost executor"):
        open_table().rewrite(
            ["2020-02-02"],
            lambda df: df.withColumn("remain_count", F.raise_error("lost executor")),
        )
    assert collect_sorted_rows(open_table().read()) == INITIAL_ROWS


def test_publish_fails_on_concurrent_write_conflict(open_table):
    def commit_concurrent_write(path: str) -> None:
        replace_store_rows(open_table())

    with pytest.raises(RuntimeError, match="another job"):
        open_table().files.publish(commit_concurrent_write)
    assert collect_sorted_rows(open_table().read()) == EXPECTED_ROWS


def test_run_deletes_only_its_own_intermediate_versions(open_table):
    table = open_table()
    previous_run_files = set(list_data_files(table.path))
    for _ in range(3):
        replace_store_rows(table)
    all_files = {path.name for path in Path(table.path).rglob("*.parquet")}
    assert all_files == previous_run_files | set(list_data_files(table.path))


def test_ledger_deduplicates_rows_and_skips_applied_batches(
    spark, tmp_path, open_table
):
    ledger = Ledger(
        spark, str(tmp_path / "ledger"), schema_of(id=BIGINT, at=MOMENT), "id", "at"
    )
    row1 = (1, "2020-02-01 10:00")
    row2 = (2, "2020-02-02 10:00")
    row3 = (3, "2020-02-01 10:00")
    for incoming_rows in ([row1, row2, row1], [row2], [row3, row1]):
        ledger.admit(create_df(spark, "id BIGINT, at TIMESTAMP_NTZ", incoming_rows))
    target = open_table()
    batches = list(ledger.unbooked(target))
    assert [collect_sorted_rows(batch.rows.select("id")) for batch in batches] == [
        [(1,), (2,)],
        [],
        [(3,)],
    ]
    target.rewrite([], lambda df: df, batches[0].name)
    assert [batch.number for batch in ledger.unbooked(target)] == [1, 2]


def test_change_count_does_not_list_commit_log(open_table, monkeypatch):
    table = open_table()
    monkeypatch.delattr(Folder, "count")
    replace_store_rows(table)
    assert open_table().files.change_count() == 2


def test_closed_ledger_partitions_are_compacted_without_losing_ids(
    spark, tmp_path, open_table, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.ledger.COMPACT_FROM", 2)
    ledger = Ledger(
        spark, str(tmp_path / "ledger"), schema_of(id=BIGINT, at=MOMENT), "id", "at"
    )
    target = open_table()

    def ingest_and_apply(*rows: tuple) -> list[list[tuple]]:
        ledger.admit(create_df(spark, "id BIGINT, at TIMESTAMP_NTZ", rows))
        applied_ids = []
        for batch in ledger.unbooked(target):
            applied_ids.append(collect_sorted_rows(batch.rows.select("id")))
            target.rewrite([], lambda df: df, batch.name)
        return applied_ids

    first_day_rows = [(row_id, "2020-02-01 10:00") for row_id in range(4)]
    for row in [*first_day_rows[:3], (9, "2020-02-02 10:00")]:
        assert ingest_and_apply(row) == [[row[:1]]]
    assert ledger.table.files.entries() == [
        "day=2020-02-01/batch=0",
        "day=2020-02-02/batch=3",
    ]
    assert ingest_and_apply(*first_day_rows) == [[(3,)]]


@pytest.mark.parametrize(
    "schema", ["branch_id BIGINT", "branch_id STRING, name STRING"]
)
def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path, schema):
    create_df(spark, schema, []).write.parquet(str(tmp_path / "branch.parquet"))
    with pytest.raises(SchemaMismatchError, match="table branch"):
        Database(spark, str(tmp_path)).given("branch")


def test_reads_date_partitioned_input(spark, tmp_path):
    create_df(spark, "remain", INITIAL_ROWS).write.partitionBy("remain_date").parquet(
        str(tmp_path / "remain.parquet")
    )
    assert collect_sorted_rows(Database(spark, str(tmp_path))["remain"]) == INITIAL_ROWS


def test_writing_requires_target(spark, awkward_dir):
    with pytest.raises(BadArgument, match="target"):
        Database(spark, awkward_dir).table("sale")


def test_preview_returns_up_to_eight_source_rows_per_table(spark, small_chain):
    rows = collect_sorted_rows(table_preview(spark, small_chain.source.path))
    sales = {row[1:] for row in rows if row[0] == "sale"}
    assert len(sales) == 8 and sales <= set(SMALL_CHAIN["sale"])
    assert rows[:-8] == sort_rows(
        ("remain", day, None, *rest) for day, *rest in SMALL_CHAIN["remain"]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"}, sparkContext=context
    )
    assert get_scratch_root(session) == "hdfs:///warehouse/_scratch"
