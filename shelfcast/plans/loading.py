"""Initial load: validate the raw tables and write each row to a clean table or to quarantine."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument
from shelfcast.operators.portions import repartition_by_date
from shelfcast.operators.screening import get_rejected_rows, validate_table
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import DATE_COLUMN, DIMENSIONS, MANAGED_SCHEMAS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table


def _load_table(
    database: Database, dimensions: dict[str, DataFrame], name: str
) -> DataFrame:
    validated_df = materialize(validate_table(name, database.given(name), dimensions))
    rejected_df = database.save(
        f"quarantine/{name}", get_rejected_rows(validated_df)
    ).read()
    table = database.table(name)
    valid_df = validated_df.filter("verdict = 'loaded'").drop("copies", "verdict")
    if name in DATE_COLUMN:
        valid_df = repartition_by_date(valid_df, DATE_COLUMN[name], *SERIES_KEY)
    table.overwrite(valid_df, f"load-{table.files.change_count()}", arranged=True)
    verdicts_df = (
        table.read()
        .select(F.lit("loaded").alias("verdict"))
        .union(rejected_df.select("verdict"))
    )
    return verdicts_df.withColumn("table_name", F.lit(name))


def _check_no_changes_by_other_jobs(table: Table) -> None:
    change_count = table.files.change_count()
    if change_count and not table.files.has_change(f"load-{change_count - 1}"):
        raise BadArgument(
            f"other jobs have changed {table.path}; load into a new target folder"
        )


def load_database(database: Database) -> DataFrame:
    """Load the valid rows of the seven planning tables and write rejected rows to ``quarantine/<table>``.

    Downstream jobs on the same database read the clean tables. Returns the ``row_count`` per
    ``table_name`` and ``verdict``, computed from the written data. Raises ``BadArgument`` if another job
    has modified any of the tables, because reloading would overwrite plans and booked sales.
    """
    raw_dfs = {name: database.given(name) for name in MANAGED_SCHEMAS}
    for name in raw_dfs:
        _check_no_changes_by_other_jobs(database.table(name))
    load_table = partial(
        _load_table, database, {name: raw_dfs[name] for name in DIMENSIONS}
    )
    # The tables are independent, so load them concurrently to overlap the small loads with the large ones.
    with ThreadPoolExecutor(len(raw_dfs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(database.spark)(load_table), name)
            for name in raw_dfs
        ]
    verdicts_df = union_by_name(future.result() for future in futures)
    return verdicts_df.groupBy("table_name", "verdict").agg(
        F.count("*").alias("row_count")
    )
