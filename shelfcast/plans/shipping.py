"""Jobs that plan and persist shipments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, Day, Period, Scope, parse_date
from shelfcast.functions.boxes import how_many_boxes
from shelfcast.operators.forecast import sales_plan
from shelfcast.operators.loads import to_load_plan, net_requirement
from shelfcast.operators.packaging import IS_SHIPPABLE, IS_UNSHIPPABLE, with_box_size
from shelfcast.operators.positions import StockPosition
from shelfcast.plans.outcome import ShipmentResult
from shelfcast.plans.positions import read_stock_position
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import BIGINT, DATE, schema_of
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import collect_distinct_dates

log = logging.getLogger(__name__)

CYCLE_SHIPMENT_SCHEMA = schema_of(
    load_plan_date=DATE,
    branch_id=BIGINT,
    product_id=BIGINT,
    demand=BIGINT,
    stock=BIGINT,
    box_count=BIGINT,
    unit_count=BIGINT,
)


def _compute_box_needs(
    database: Database,
    plan_df: DataFrame,
    horizon: Period,
    scope: Scope,
    quarantine_name: str,
    stock_position: StockPosition | None = None,
) -> tuple[DataFrame, dict]:
    """Return the box count for each shippable series, and the numbers of planned and quarantined series.

    Series whose product has no valid box size are written to the ``quarantine_name`` table with their unmet need.
    """
    needs_df = net_requirement(
        plan_df, database["remain"], database["sale"], horizon, scope, stock_position
    )
    needs_df = materialize(
        with_box_size(needs_df, database["product"], database["box_type"])
    )
    needs_df = needs_df.withColumn("load_plan_date", F.lit(horizon.first_day))
    counts_df = needs_df.selectExpr(
        f"count_if({IS_SHIPPABLE}) AS rows_written",
        f"count_if({IS_UNSHIPPABLE}) AS series_set_aside",
    )
    counts = counts_df.first().asDict()
    quarantine_table = database.output(
        quarantine_name, needs_df.schema, "load_plan_date"
    )
    quarantine_table.replace(
        [horizon.first_day], needs_df.filter(IS_UNSHIPPABLE), scope
    )
    if counts["series_set_aside"]:
        log.warning(
            "%d series have no usable box; see %s",
            counts["series_set_aside"],
            quarantine_table.path,
        )
    return (
        needs_df.filter(IS_SHIPPABLE).withColumn("box_count", how_many_boxes("need")),
        counts,
    )


def plan_shipment(
    database: Database,
    *,
    first_day: Day,
    day_count: int,
    product_id: int | None = None,
    branch_id: int | None = None,
    position_day: Day | None = None,
) -> ShipmentResult:
    """Plan the shipment that goes on sale on ``first_day`` and must cover ``day_count`` days.

    Overwrites the in-scope rows for that date in ``stored_load_plan``. Days missing from the
    sales plan contribute no demand, so their number is logged and reported in the result.
    If ``position_day`` is given, stock is rolled forward from that snapshot and earlier dates are not read.
    """
    horizon = Period(first_day, day_count)
    scope = Scope(branch_id, product_id)
    stock_position = (
        None if position_day is None else read_stock_position(database, position_day)
    )
    plan_df = database["stored_sales_plan"]
    table = database.table("stored_load_plan")
    planned_days = collect_distinct_dates(
        scope.narrow(plan_df).filter(horizon.holds("sale_plan_date")), "sale_plan_date"
    )
    if days_without_plan := day_count - len(planned_days):
        log.warning(
            "%d of the %d days to cover have no sales plan",
            days_without_plan,
            day_count,
        )
    boxes_df, counts = _compute_box_needs(
        database, plan_df, horizon, scope, "quarantine/unshippable", stock_position
    )
    table.replace([horizon.first_day], to_load_plan(boxes_df, horizon), scope)
    return ShipmentResult(
        table.path,
        horizon.first_day,
        horizon.last_day,
        days_without_plan=days_without_plan,
        **counts,
    )


def run_cycle(
    database: Database,
    *,
    first_day: Day,
    day_count: int,
    first_analyze_day: Day | None = None,
) -> DataFrame:
    """Forecast the week starting on ``first_day``, then plan that day's shipment from the persisted forecast.

    Both outputs are written to a dedicated directory under ``cycles``, so the planners' tables are not modified.
    If a run was interrupted after the forecast, the next run resumes at the shipment stage. Returns the shipment
    with the underlying demand and stock.
    """
    horizon = Period(first_day, day_count)
    if day_count > 7:
        raise BadArgument(
            f"day_count {day_count} is longer than the week that is forecast"
        )
    forecast_df = sales_plan(database["sale"], horizon.first_day, first_analyze_day)
    history_start = (
        "start" if first_analyze_day is None else parse_date(first_analyze_day)
    )
    cycle_dir = f"cycles/{horizon.first_day}_from_{history_start}"

    plan_table = database.output(
        f"{cycle_dir}/sales_plan", forecast_df.schema, "sale_plan_date"
    )
    shipment_table = database.output(
        f"{cycle_dir}/load_plan", CYCLE_SHIPMENT_SCHEMA, "load_plan_date"
    )
    plan_table.files.recover()
    # Each shipment commit is tagged with the version of the forecast it was planned from.
    forecast_version = plan_table.files.change_count()
    if forecast_version == 0 or shipment_table.files.has_change(
        f"forecast-{forecast_version}"
    ):
        plan_table.overwrite(forecast_df)
        forecast_version += 1

    boxes_df, _ = _compute_box_needs(
        database, plan_table.read(), horizon, Scope(), f"{cycle_dir}/unshippable"
    )
    shipment_table.overwrite(
        boxes_df.withColumn("unit_count", F.expr("box_count * count_of_units")),
        f"forecast-{forecast_version}",
    )
    return shipment_table.read()
