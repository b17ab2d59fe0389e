"""Persistence for trained models and their evaluation metrics."""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame

from shelfcast.sources.database import Database
from shelfcast.sources.folder import Folder
from shelfcast.sources.publisher import Publisher

log = logging.getLogger(__name__)

M = TypeVar("M", bound=Model)


def save_model(database: Database, name: str, model: M) -> M:
    """Save ``model`` and return the reloaded copy, so that scoring uses exactly what was persisted."""
    path = database.path_of(f"models/{name}")
    Publisher(Folder(database.spark, path)).publish(model.save)
    return type(model).load(path)


def report_metrics(database: Database, name: str, metrics_df: DataFrame) -> dict:
    """Save and log a single row of evaluation metrics, and return it as a dict."""
    metrics = database.save(f"quality/{name}", metrics_df).read().first().asDict()
    log.info("quality of %s: %s", name, metrics)
    return metrics
