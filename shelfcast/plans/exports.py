"""CSV export of delivery notes for the warehouse and the stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.arguments import Day, parse_date
from shelfcast.operators.reports import delivery_notes
from shelfcast.sources.database import Database
from shelfcast.sources.folder import Folder
from shelfcast.sources.publisher import Publisher
from shelfcast.sources.schemas import BIGINT, DATE, INT, STRING, schema_of

DELIVERY_NOTE_SCHEMA = schema_of(
    load_plan_date=DATE,
    branch_id=BIGINT,
    branch_name=STRING,
    line_no=INT,
    product_id=BIGINT,
    product_name=STRING,
    box_count=BIGINT,
    unit_count=BIGINT,
    note_boxes=BIGINT,
)

# Doubled quotes, no whitespace trimming and a fixed line separator let any name round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_delivery_notes(
    database: Database, dates: Iterable[Day] | None = None
) -> str:
    """Write the delivery notes for ``dates`` (None: all) as CSV, partitioned by date, and return the output path.

    Existing partitions for those dates are overwritten.
    """
    load_plan = database["stored_load_plan"]
    partition_dirs = None
    if dates is not None:
        dates = [parse_date(day) for day in dates]
        load_plan = load_plan.filter(F.col("load_plan_date").isin(dates))
        partition_dirs = [f"load_plan_date={day}" for day in dates]
    notes = delivery_notes(
        load_plan, database["product"], database["branch"], database["box_type"]
    )
    path = database.path_of("delivery_notes")
    write_csv = notes.write.partitionBy("load_plan_date").options(**_CSV_OPTIONS).csv
    Publisher(Folder(database.spark, path), "load_plan_date=*").publish(
        write_csv, replacing=partition_dirs
    )
    return path


def read_delivery_notes(spark: SparkSession, path: str) -> DataFrame:
    """Read exported delivery note lines, failing on malformed records."""
    lines = (
        spark.read.schema(DELIVERY_NOTE_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return lines.select(*DELIVERY_NOTE_SCHEMA.names).fillna(
        "", ["branch_name", "product_name"]
    )
