"""Spark session setup for the CLI. The library itself works with any session passed to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Joins and writes rely on adaptive query execution to split skewed keys and large date partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # IDs and small counts are much larger in memory than on disk. Base broadcast decisions on the in-memory size.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Streaming jobs reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for each column expression slows plan building noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
