"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.folder import Folder

log = logging.getLogger(__name__)

_RUN_FOLDER = f"shelfcast-{uuid.uuid4().hex}"
_current_folder = ContextVar("scratch folder", default=_RUN_FOLDER)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else ``_scratch`` in the session's warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    ).rstrip("/")


def is_local_folder_on_cluster(path: str, master: str) -> bool:
    """Return whether ``path`` is the fallback scratch directory on a local disk while ``master`` is a cluster."""
    is_local_fallback = path.endswith("/_scratch") and urlsplit(path).scheme in (
        "",
        "file",
    )
    return is_local_fallback and master.partition("[")[0] != "local"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on process exit."""
    scratch_root = _open_run_folder(spark, get_scratch_root(spark))
    return scratch_root.path_of(f"{_current_folder.get()}/{uuid.uuid4().hex}")


@lru_cache(maxsize=4)
def _open_run_folder(spark: SparkSession, path: str) -> Folder:
    if is_local_folder_on_cluster(path, spark.sparkContext.master):
        log.warning(
            "intermediate tables go to %s, which executors may not share; set spark.checkpoint.dir",
            path,
        )
    scratch_root = Folder(spark, path)
    scratch_root.make_until_exit(_RUN_FOLDER)
    return scratch_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and its lineage is truncated."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, Row]:
    """Run :func:`materialize` and also return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    metric_cols = (
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in metrics.items()
    )
    materialized_df = materialize(df.observe(observation, *metric_cols))
    return materialized_df, Row(**observation.get)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so that streaming jobs do not accumulate them."""
    temp_dir = f"{_RUN_FOLDER}/{uuid.uuid4().hex}"
    token = _current_folder.set(temp_dir)
    try:
        yield
    finally:
        _current_folder.reset(token)
        Folder(spark, get_scratch_root(spark)).remove(temp_dir)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. This invalidates any DataFrame that reads from it."""
    Folder(spark, get_scratch_root(spark)).remove(_RUN_FOLDER)
