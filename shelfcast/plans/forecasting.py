"""Jobs that compute and store sales plans."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import Day, Period, Scope, validate_integer
from shelfcast.operators.feeds import book_sales, daily_sales, filter_valid_lines
from shelfcast.operators.forecast import history, past_sales_plans, sales_plan
from shelfcast.operators.plan_review import plan_revision_diff
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.skew import join_skewed_lookup
from shelfcast.plans.intake import filter_unbooked_lines
from shelfcast.plans.outcome import JobResult
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import BIGINT, DATE, INT, schema_of
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table, collect_distinct_dates

PAST_PLANS_SCHEMA = schema_of(
    first_plan_day=DATE,
    sale_plan_date=DATE,
    dw=INT,
    branch_id=BIGINT,
    product_id=BIGINT,
    sale_plan_count=INT,
    basis_rows=BIGINT,
)
_THURSDAY = 3


def forecast_week(
    database: Database,
    *,
    first_plan_day: Day,
    first_analyze_day: Day | None = None,
    product_id: int | None = None,
    branch_id: int | None = None,
    into: Table | None = None,
) -> JobResult:
    """Forecast the seven days from ``first_plan_day`` and overwrite the existing plan for the given scope.

    History runs from ``first_analyze_day`` (None: no lower bound) up to the start of the plan. Other dates,
    products and stores in ``stored_sales_plan``, or in the table ``into``, are left unchanged.
    """
    week = Period.week(first_plan_day)
    scope = Scope(branch_id, product_id)
    forecast = sales_plan(database["sale"], week.first_day, first_analyze_day, scope)
    table = into or database.table("stored_sales_plan")
    table.replace(week.dates(), forecast, scope)
    return JobResult(
        table.path,
        week.first_day,
        week.last_day,
        scope.narrow(table.read(week.dates())).count(),
    )


def refresh_for_late_lines(
    database: Database,
    *,
    first_plan_day: Day,
    first_analyze_day: Day | None = None,
    into: Table | None = None,
) -> DataFrame:
    """Recompute a stored week's forecast for only the series whose history has late-arriving lines in ``till_line``.

    The result is the same whether or not those lines have been booked yet. Returns the plan days that
    changed, with their ``old_count`` and ``new_count``.
    """
    week = Period.week(first_plan_day)
    sale = history(database["sale"], week.first_day, first_analyze_day)
    lines = filter_valid_lines(database["till_line"]).withColumn(
        "sale_date", F.to_date("sold_at")
    )
    late_lines = materialize(history(lines, week.first_day, first_analyze_day))
    affected_series = late_lines.select(SERIES_KEY).distinct()
    new_history = book_sales(
        join_skewed_lookup(sale, affected_series, SERIES_KEY, "left_semi"),
        daily_sales(filter_unbooked_lines(database, late_lines)),
    )
    new_plan = materialize(sales_plan(new_history, week.first_day))

    table = into or database.table("stored_sales_plan")
    old_plan = join_skewed_lookup(
        table.read(week.dates()), affected_series, SERIES_KEY, "left_semi"
    )
    changes = materialize(
        plan_revision_diff(old_plan, new_plan)
        .filter("difference <> 0")
        .select("sale_plan_date", *SERIES_KEY, "old_count", "new_count")
        .fillna(0, ["old_count", "new_count"])
    )
    table.rewrite(
        week.dates(),
        lambda stored: union_by_name(
            [
                join_skewed_lookup(stored, affected_series, SERIES_KEY, "left_anti"),
                new_plan,
            ]
        ),
    )
    return changes


def backfill_sales_plans(
    database: Database, *, history_weeks: int = 5, weeks_per_step: int = 13
) -> Table:
    """Backfill the point-in-time forecast for every past plan week into a separate table.

    Weeks are written in batches of ``weeks_per_step`` and existing weeks are skipped, so an interrupted
    run resumes where it stopped.
    """
    validate_integer(history_weeks, "history_weeks", at_least=1)
    validate_integer(weeks_per_step, "weeks_per_step", at_least=1)
    sale = database["sale"]
    table = database.output(
        f"past_sales_plans_{history_weeks}_weeks", PAST_PLANS_SCHEMA, "sale_plan_date"
    )
    table.files.recover()

    sale_days = [
        date.fromisoformat(day) for day in collect_distinct_dates(sale, "sale_date")
    ]
    sale_weeks = {day - timedelta((day.weekday() - _THURSDAY) % 7) for day in sale_days}
    weeks_with_history = {
        week + timedelta(weeks=offset)
        for week in sale_weeks
        for offset in range(1, history_weeks + 1)
        if 7 * offset <= (sale_days[-1] - week).days + 1
    }
    stored_dates = set(table.dates())
    pending_weeks = sorted(
        week for week in weeks_with_history if str(week) not in stored_dates
    )
    for start in range(0, len(pending_weeks), weeks_per_step):
        table.put(
            past_sales_plans(
                sale, pending_weeks[start : start + weeks_per_step], history_weeks
            )
        )
    return table
