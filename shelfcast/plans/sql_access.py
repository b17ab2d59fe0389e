"""Spark SQL access to the database through temporary views and functions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.arguments import ALL_STORES_SCOPE, Scope
from shelfcast.functions.boxes import register_how_many_boxes
from shelfcast.operators.loads import compute_planned_day_needs
from shelfcast.operators.packaging import with_box_size
from shelfcast.operators.sales_stats import sales_summary
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import INPUT_SCHEMAS

_PLANNING_WEEK_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION planning_week(first_plan_day DATE)
    RETURNS TABLE (sale_plan_date DATE, dw INT)
    RETURN SELECT day, weekday(day) + 1
           FROM explode(sequence(first_plan_day, date_add(first_plan_day, 6))) AS week (day)
"""


def register_sales_summary(database: Database, scope: Scope = ALL_STORES_SCOPE) -> None:
    """Register the temporary view ``sales_summary``."""
    sales_summary(database["sale"], scope).createOrReplaceTempView("sales_summary")


def register_sql_objects(database: Database) -> None:
    """Register the current state of each table as a temporary view for ``spark.sql``.

    Also registers the view ``sales_summary``, the function ``how_many_boxes(need, capacity)`` and
    the table function ``planning_week(first_plan_day)``.
    """
    for name in INPUT_SCHEMAS:
        if name in database:
            database[name].createOrReplaceTempView(name)
    register_sales_summary(database)
    register_how_many_boxes(database.spark)
    database.spark.sql(_PLANNING_WEEK_DDL)


def round_planned_days(database: Database) -> DataFrame:
    """Round each planned day's need to whole boxes with the SQL function ``how_many_boxes``.

    The function rejects non-positive capacities, so those rows are written to ``quarantine/empty_boxes``.
    """
    needs_df = compute_planned_day_needs(
        database["stored_sales_plan"], database["remain"]
    )
    needs_df = with_box_size(needs_df, database["product"], database["box_type"]).drop(
        "box_type_id"
    )
    plan_df = with_box_size(
        database["stored_sales_plan"], database["product"], database["box_type"]
    )
    database.save("quarantine/empty_boxes", plan_df.filter("count_of_units <= 0"))
    register_how_many_boxes(database.spark)
    return database.spark.sql(
        """SELECT *, how_many_boxes(need, count_of_units) AS box_count
           FROM {needs} WHERE count_of_units IS NULL OR count_of_units > 0""",
        needs=needs_df,
    )
