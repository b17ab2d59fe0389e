"""Jobs for the distribution centres."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.arguments import Day, Period, parse_date
from shelfcast.operators.centres import (
    compute_daily_coverage,
    collect_daily_demands,
    prepare_daily_limits,
    distribute_over_centres,
    filter_valid_routes,
    purchase_plan,
    replenish,
    explode_shipments_by_centre,
)
from shelfcast.operators.packaging import (
    IS_SHIPPABLE,
    IS_UNSHIPPABLE,
    filter_shippable,
    with_box_size,
)
from shelfcast.operators.series import SERIES_KEY, filter_nonempty_shipments
from shelfcast.operators.stock import stock_estimate, with_stock
from shelfcast.operators.warehouse import ordered_boxes
from shelfcast.plans.outcome import ReplenishmentResult
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import BIGINT, DATE, schema_of
from shelfcast.sources.scratch import materialize_with_metrics
from shelfcast.sources.table import Table, date_filter

log = logging.getLogger(__name__)


def _overwrite_table(
    database: Database, name: str, df: DataFrame, dates: Sequence[Day] | None
) -> Table:
    """Overwrite the ``dates`` partitions of table ``name`` with ``df``, or the whole table if ``dates`` is None."""
    if dates is None:
        return database.save(name, df, "load_plan_date")
    table = database.output(name, df.schema, "load_plan_date")
    table.replace(dates, df)
    return table


def distribute_shipments(
    database: Database, *, dates: Sequence[Day] | None = None
) -> Table:
    """Assign each box ordered on ``dates`` (None: all) to a centre and write the result to ``centre_shipments``.

    Boxes that no centre can ship have a null ``centre_id``; a centre with no stock or capacity data for
    the day ships nothing. Orders for an unknown store or without a usable box go to ``quarantine/centre_orders``.
    """
    parsed_dates = (
        None if dates is None else [parse_date(day, "dates") for day in dates]
    )
    packaging_tables = database["product"], database["box_type"]

    def filter_by_dates(df: DataFrame) -> DataFrame:
        return (
            df
            if parsed_dates is None
            else df.filter(date_filter("load_plan_date", parsed_dates))
        )

    orders = ordered_boxes(filter_by_dates(database["stored_load_plan"]))
    reason_expr = f"CASE WHEN is_known IS NULL THEN 'unknown_store' WHEN {IS_UNSHIPPABLE} THEN 'no_usable_box' END AS reason"
    checked_orders, metrics = materialize_with_metrics(
        with_box_size(orders, *packaging_tables)
        .join(
            database["branch"].selectExpr("branch_id", "true AS is_known"),
            "branch_id",
            "left",
        )
        .selectExpr(*orders.columns, reason_expr),
        refused="count(reason)",
    )
    quarantine = _overwrite_table(
        database,
        "quarantine/centre_orders",
        checked_orders.filter("reason IS NOT NULL"),
        parsed_dates,
    )
    if metrics.refused:
        log.warning(
            "%d orders cannot be shipped; see %s", metrics.refused, quarantine.path
        )

    routes = filter_valid_routes(database["centre_route"], database["centre"])
    limits = map(
        filter_by_dates,
        prepare_daily_limits(database["centre_stock"], database["centre_capacity"]),
    )
    shipments = distribute_over_centres(
        checked_orders.filter("reason IS NULL").drop("reason"), routes, *limits
    )
    shipments_with_units = with_box_size(shipments, *packaging_tables).selectExpr(
        *shipments.columns, "box_count * count_of_units AS unit_count"
    )
    return _overwrite_table(
        database, "centre_shipments", shipments_with_units, parsed_dates
    )


def replenishment_table(database: Database) -> Table:
    """Return the output table of :func:`replenish_stores`: one row per date, series and centre serving the store."""
    bigint_fields = dict.fromkeys(
        [
            *SERIES_KEY,
            "centre_id",
            "demand",
            "opening_stock",
            "ordered_boxes",
            "box_count",
        ],
        BIGINT,
    )
    return database.output(
        "centre_replenishment",
        schema_of(load_plan_date=DATE, **bigint_fields),
        "load_plan_date",
    )


def replenish_stores(
    database: Database, *, first_day: Day, day_count: int = 7
) -> ReplenishmentResult:
    """Plan daily orders and their supply from the centres for a week, as those dates of ``centre_replenishment``.

    Each order starts from the stock that the day before has really left. ``centre_replenishment_cover`` and the
    outcome tell how many planned units stay uncovered each day. The days of series without a usable box go to
    ``quarantine/centre_replenishment`` with their demand, which is not in those totals.
    """
    period = Period(first_day, day_count)
    stock = stock_estimate(database["remain"], database["sale"], period.first_day)
    demand_with_stock = with_stock(
        collect_daily_demands(database["stored_sales_plan"], period), stock
    )
    series, metrics = materialize_with_metrics(
        with_box_size(demand_with_stock, database["product"], database["box_type"]),
        set_aside=f"count_if({IS_UNSHIPPABLE})",
    )
    unshippable = (
        series.filter(IS_UNSHIPPABLE)
        .selectExpr(*SERIES_KEY, "posexplode(demands) AS (offset, demand)")
        .selectExpr(
            f"DATE '{period.first_day}' + offset AS load_plan_date",
            *SERIES_KEY,
            "demand",
        )
    )
    quarantine = _overwrite_table(
        database, "quarantine/centre_replenishment", unshippable, period.dates()
    )
    if metrics.set_aside:
        log.warning(
            "%d series have no usable box; see %s", metrics.set_aside, quarantine.path
        )

    routes = filter_valid_routes(database["centre_route"], database["centre"])
    limits = prepare_daily_limits(database["centre_stock"], database["centre_capacity"])
    stock_limits, capacity_limits = (
        df.filter(period.holds("load_plan_date")) for df in limits
    )
    daily_plan = replenish(
        series.filter(IS_SHIPPABLE), routes, stock_limits, capacity_limits, period
    )
    coverage_table = _overwrite_table(
        database,
        "centre_replenishment_cover",
        compute_daily_coverage(daily_plan),
        period.dates(),
    )
    table = replenishment_table(database)
    table.replace(period.dates(), explode_shipments_by_centre(daily_plan))

    uncovered = dict(
        coverage_table.read(period.dates())
        .select("load_plan_date", "uncovered_units")
        .collect()
    )
    uncovered_by_date = {str(day): uncovered.get(day, 0) for day in period.dates()}
    if any(uncovered_by_date.values()):
        log.warning(
            "planned units left uncovered: %s; see %s",
            uncovered_by_date,
            coverage_table.path,
        )
    rows_written = table.read(period.dates()).count()
    return ReplenishmentResult(
        table.path,
        period.first_day,
        period.last_day,
        rows_written,
        metrics.set_aside,
        uncovered_by_date,
    )


def plan_purchases(database: Database, *, first_day: Day) -> Table:
    """Plan what each centre must receive on the seven days from ``first_day`` and write it to ``centre_purchases``."""
    week = Period(first_day, 7)
    orders = filter_shippable(
        filter_nonempty_shipments(database["stored_load_plan"]),
        database["product"],
        database["box_type"],
    )
    routes = filter_valid_routes(database["centre_route"], database["centre"])
    purchases = purchase_plan(orders, routes, database["centre_stock"], week)
    return _overwrite_table(database, "centre_purchases", purchases, week.dates())
