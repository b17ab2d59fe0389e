from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfcast import Database
from shelfcast.session import start_session
from shelfcast.sources.folder import Folder
from tests.awkward_chain import generate_edge_case_tables
from tests.small_chain import SMALL_CHAIN
from tests.support import MANY_PARTITIONS_CONF, append_parquet_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        # Avoid launching a Spark job just to list a hundred local partition directories.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def database_with(spark: SparkSession, tmp_path) -> Callable[..., Database]:
    """Return a factory that appends rows, keyed by table name, to the test database and returns the database."""
    return lambda **tables: Database(
        spark,
        append_parquet_files(tmp_path / "source", **tables),
        str(tmp_path / "target"),
    )


@pytest.fixture
def small_chain(database_with) -> Database:
    return database_with(**SMALL_CHAIN)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings) -> None:
    settings(MANY_PARTITIONS_CONF)


@pytest.fixture
def stopped_at(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that injects a failure and asserts that the enclosed job raises it.

    The failure occurs just before the ``occurrence``-th file move to a path matching ``pattern``.
    """

    @contextmanager
    def inject_failure(pattern: str, occurrence: int = 1) -> Iterator[None]:
        original_move, matched_names = Folder.move, []

        def failing_move(folder: Folder, name: str, new_name: str) -> None:
            if re.search(pattern, folder.path_of(new_name)):
                matched_names.append(new_name)
                if len(matched_names) >= occurrence:
                    raise OSError("stopped by the test")
            original_move(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "move", failing_move)
            yield

    return inject_failure
