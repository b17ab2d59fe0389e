"""Jobs that process the queue of requested forecast and shipment runs in ``plan_call``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.calls import (
    CallScanFilter,
    call_outcomes,
    compute_call_forecasts,
    compute_call_needs,
    check_calls,
    explode_call_days,
    get_latest_calls,
    get_effective_call_days,
)
from shelfcast.operators.packaging import round_to_boxes
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup, disable_broadcast
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import INPUT_SCHEMAS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table, collect_distinct_dates


def _quarantine_rejected_calls(
    database: Database, name: str, checked_calls: DataFrame
) -> None:
    rejected_calls = checked_calls.filter("verdict <> 'ok'").select(
        *INPUT_SCHEMAS["plan_call"].names, "verdict", "return_code"
    )
    database.save(f"quarantine/{name}", rejected_calls)


def validate_calls(database: Database) -> DataFrame:
    """Assign each call a verdict and return code. Rejected calls go to ``quarantine/plan_call`` with their original values."""
    checked_calls = check_calls(database["plan_call"])
    _quarantine_rejected_calls(database, "plan_call", checked_calls)
    return checked_calls.select(
        "call_id", "job", "first_date", "first_analyze_date", "verdict", "return_code"
    )


def preview_calls(database: Database) -> DataFrame:
    """Report which accepted calls take effect and which are overridden by later ones, without running any."""
    return call_outcomes(check_calls(database["plan_call"]))


def _run_calls(
    database: Database,
    job: str,
    table: Table,
    read_source: Callable[[CallScanFilter], DataFrame],
    compute: Callable[[DataFrame, CallScanFilter, DataFrame], DataFrame],
) -> Table:
    """Apply the accepted calls of ``job`` to ``table``.

    The source is read once, filtered to what the effective calls need. Only series in it can produce new rows.
    Stored rows of series that no call targets pass directly from the scan to the write.
    """
    checked_calls = check_calls(database["plan_call"]).filter(F.col("job") == job)
    _quarantine_rejected_calls(database, f"{job}_calls", checked_calls)
    call_days = materialize(
        get_effective_call_days(explode_call_days(checked_calls, job))
    )

    def apply_calls(stored: DataFrame) -> DataFrame:
        if (scan_filter := CallScanFilter.of(call_days)) is None:
            return stored
        source = materialize(read_source(scan_filter))
        in_scope = stored.filter(scan_filter.covers())
        out_of_scope = stored.filter(~scan_filter.covers())
        series = materialize(
            source.select(SERIES_KEY).union(in_scope.select(SERIES_KEY)).distinct()
        )
        calls = materialize(get_latest_calls(call_days, series))
        replaced_keys = calls.selectExpr(*SERIES_KEY, f"day AS {table.date_column}")
        unchanged = join_skewed_lookup(
            in_scope,
            disable_broadcast(replaced_keys),
            replaced_keys.columns,
            "left_anti",
        )
        return union_by_name(
            [out_of_scope, unchanged, compute(calls, scan_filter, source)]
        )

    table.rewrite(collect_distinct_dates(call_days, "day"), apply_calls)
    return table


def run_forecast_calls(database: Database) -> Table:
    """Update ``stored_sales_plan`` as if the accepted forecast calls had run sequentially."""
    return _run_calls(
        database,
        "plan",
        database.table("stored_sales_plan"),
        lambda scan_filter: scan_filter.sale_days(database["sale"]),
        lambda calls, _, sale_days: compute_call_forecasts(calls, sale_days),
    )


def run_load_calls(database: Database) -> Table:
    """Update ``stored_load_plan`` as if the accepted shipment calls had run sequentially."""
    sales_plan = database["stored_sales_plan"]

    def compute_load_plan(
        calls: DataFrame, scan_filter: CallScanFilter, plan_days: DataFrame
    ) -> DataFrame:
        needs = compute_call_needs(
            calls, scan_filter, plan_days, database["remain"], database["sale"]
        )
        return round_to_boxes(
            needs, database["product"], database["box_type"]
        ).selectExpr(
            "load_plan_date", *SERIES_KEY, "box_count AS load_plan_box_count", "call_id"
        )

    return _run_calls(
        database,
        "load",
        database.table("stored_load_plan"),
        lambda scan_filter: scan_filter.plan_days(sales_plan),
        compute_load_plan,
    )
