"""Predefined queries that expose every job and report as a function of ``(spark, data_dir)``.

Queries use the settings in :mod:`shelfcast.queries.standard`. Any output is written to a new
scratch directory, so ``data_dir`` is never modified. To use other dates or a persistent target,
call the underlying operator or job directly.

Most queries have a ``.sql`` file of the same name that defines the expected result in plain DuckDB SQL.
The tests compare each query's output against it.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "tables",
    "planning",
    "shipping",
    "reports",
    "sales",
    "stock",
    "warehouse",
    "stores",
    "models",
    "live",
)


def all_queries() -> dict[str, Query]:
    """Return the predefined queries keyed by name, in topic order."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str | None:
    """Load ``<name>.sql``, recursively replacing each ``$other`` with ``other.sql``. Return None if not found."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_expected_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
