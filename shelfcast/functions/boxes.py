"""Round unit counts up to whole boxes, in the DataFrame API and in SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BOX_COUNT_SQL = """
    CASE
        WHEN {capacity} <= 0 THEN raise_error('box capacity must be positive, not ' || {capacity})
        WHEN {need} < 0 THEN 0
        ELSE {need} div {capacity} + CAST({need} % {capacity} > 0 AS BIGINT)
    END
"""


def how_many_boxes(need: str, capacity: str = "count_of_units") -> Column:
    """Return the minimum number of boxes for ``need`` units. Both arguments are SQL expressions.

    A surplus (negative need) returns 0 even if the capacity is null. Otherwise a null in either
    argument returns null. A capacity of zero or less raises an error.
    """
    return F.expr(_BOX_COUNT_SQL.format(need=f"({need})", capacity=f"({capacity})"))


def register_how_many_boxes(spark: SparkSession) -> None:
    """Define, or redefine, ``how_many_boxes(need, capacity)`` for the session's SQL."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION how_many_boxes(need BIGINT, capacity BIGINT) "
        f"RETURNS BIGINT RETURN {_BOX_COUNT_SQL.format(need='need', capacity='capacity')}"
    )
