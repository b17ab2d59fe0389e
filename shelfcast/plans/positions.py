"""Maintain snapshots in the ``stock_position`` table so shipment jobs can skip historical counts and sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, Day, parse_date
from shelfcast.operators.positions import StockPosition
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import BIGINT, DATE, INT, schema_of
from shelfcast.sources.table import Table

_SCHEMA = schema_of(
    position_date=DATE,
    branch_id=BIGINT,
    product_id=BIGINT,
    remain_date=DATE,
    remain_count=INT,
    sold_since=BIGINT,
)


def position_table(database: Database) -> Table:
    return database.output("stock_position", _SCHEMA, "position_date")


def read_stock_position(database: Database, day: Day) -> StockPosition:
    """Read the snapshot that :func:`settle_stock` wrote for ``day``.

    Raises ``BadArgument`` if there is none. This includes a snapshot taken before any stock count, which has no rows.
    """
    table = position_table(database)
    position_date = parse_date(day, "position_day")
    if str(position_date) not in table.dates():
        raise BadArgument(f"no stock position is stored for {position_date}")
    return StockPosition(
        position_date, table.read([position_date]).drop("position_date")
    )


def settle_stock(
    database: Database, *, position_day: Day, changed_since: Day | None = None
) -> Table:
    """Snapshot all counts and sales before ``position_day`` to ``stock_position``, building on the previous snapshot.

    Choose a day for which late till lines and counts are no longer expected. If late data does arrive, pass its
    earliest date as ``changed_since``: snapshots after that date are deleted rather than reused.
    """
    table = position_table(database)
    position_date = parse_date(position_day, "position_day")
    valid_until = (
        date.max
        if changed_since is None
        else parse_date(changed_since, "changed_since")
    )
    stored_dates = [date.fromisoformat(day) for day in table.dates()]
    base_date = max(
        (day for day in stored_dates if day < position_date and day <= valid_until),
        default=None,
    )
    build_position = (
        StockPosition.from_history
        if base_date is None
        else read_stock_position(database, base_date).advanced
    )
    position_df = build_position(
        database["remain"], database["sale"], position_date
    ).rows.withColumn("position_date", F.lit(position_date))
    table.replace(
        [position_date, *(day for day in stored_dates if day > valid_until)],
        position_df,
    )
    return table
