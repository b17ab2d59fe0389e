"""Process queued requests (calls) to run the forecast or the shipment job.

A call overwrites its scope on its dates and reads nothing that another call of the same job
writes. Only the latest call covering each series and day therefore matters (last write wins),
and a queue of any length is processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.arguments import Period
from shelfcast.functions.arithmetic import total
from shelfcast.functions.dates import parse_date_column
from shelfcast.operators.forecast import (
    forecast_units,
    history,
    planning_week,
    weekday_aggregates,
)
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    union_by_name,
)
from shelfcast.operators.skew import (
    MAX_BROADCAST_ROWS,
    join_skewed_lookup,
    disable_broadcast,
)
from shelfcast.operators.stock import with_opening_stock
from shelfcast.sources.scratch import materialize, materialize_with_metrics

# The index of each status is its return code.
VALIDATION_STATUSES = [
    "ok",
    "unknown_job",
    "bad_first_day",
    "bad_history",
    "bad_day_count",
]

# The key columns that are non-null for each scope type.
_KEYS_BY_SCOPE = {
    "chain": (),
    "store": ("branch_id",),
    "product": ("product_id",),
    "series": tuple(SERIES_KEY),
}
# The sales or plan date range that a call reads, in epoch days because a horizon may overflow the date type.
_READ_START_DAY = (
    f"coalesce(unix_date(if(job = 'plan', first_analyze_date, first_date)), {-(2**31)})"
)
_READ_END_DAY = "unix_date(first_date) + if(job = 'plan', 0L, day_count) - 1"


def check_calls(plan_call: DataFrame) -> DataFrame:
    """Parse and validate each call, adding its ``job``, two parsed dates, a ``verdict`` and a ``return_code``."""
    job = F.coalesce(
        *(
            F.when(F.col("job_name").rlike(rf"(?i)\A *{name} *\z"), name)
            for name in ("plan", "load")
        )
    )
    status_sql = """
        CASE WHEN job IS NULL THEN 'unknown_job'
             WHEN first_date IS NULL THEN 'bad_first_day'
             WHEN job = 'plan' AND first_analyze_day IS NOT NULL
                  AND (first_analyze_date < first_date) IS NOT TRUE THEN 'bad_history'
             WHEN job = 'load' AND (day_count >= 1) IS NOT TRUE THEN 'bad_day_count'
             ELSE 'ok' END
    """
    return (
        plan_call.withColumns(
            {
                "job": job,
                "first_date": parse_date_column("first_day"),
                "first_analyze_date": parse_date_column("first_analyze_day"),
            }
        )
        .withColumn("verdict", F.expr(status_sql))
        .withColumn(
            "return_code",
            (F.array_position(F.lit(VALIDATION_STATUSES), F.col("verdict")) - 1).cast(
                "int"
            ),
        )
    )


def expand_requested_weeks(checked_calls: DataFrame) -> DataFrame:
    """Expand each forecast call with a parseable first day into its seven dates and weekdays."""
    forecast_calls = checked_calls.filter("job = 'plan' AND first_date IS NOT NULL")
    return planning_week(forecast_calls, "first_date").select(
        "call_id", "sale_plan_date", "dw"
    )


def explode_call_days(checked_calls: DataFrame, job: str) -> DataFrame:
    """Return one row for each valid call of ``job`` and each ``day`` that it overwrites."""
    valid_calls = checked_calls.filter(
        (F.col("job") == job) & (F.col("verdict") == "ok")
    )
    if job == "plan":
        return planning_week(valid_calls, "first_date").withColumnRenamed(
            "sale_plan_date", "day"
        )
    return valid_calls.withColumn("day", F.col("first_date"))


def _scope_predicate(scope_keys: Sequence[str], prefix: str = "") -> str:
    return " AND ".join(
        f"{prefix}{name} IS {'NOT ' if name in scope_keys else ''}NULL"
        for name in SERIES_KEY
    )


def _with_last_call_order(call_days: DataFrame) -> DataFrame:
    """Add ``last_turn``, the sort key of the latest call of the same job that overwrites the row's whole scope that day.

    This may be the row's own call. The lookup side is first deduplicated to the latest call per scope and day, so
    each row matches at most one row per scope type rather than every overlapping call.
    """
    call_order = F.struct("called_at", "call_id")
    df = call_days.withColumn("last_turn", call_order)
    for scope_keys in _KEYS_BY_SCOPE.values():
        join_keys = [*scope_keys, "job", "day"]
        latest = (
            call_days.filter(_scope_predicate(scope_keys))
            .groupBy(*join_keys)
            .agg(F.max(call_order).alias("rival"))
        )
        df = (
            join_skewed_lookup(df, latest, join_keys, "left")
            .withColumn("last_turn", F.greatest("last_turn", "rival"))
            .drop("rival")
        )
    return df


def get_effective_call_days(call_days: DataFrame) -> DataFrame:
    """Return the :func:`explode_call_days` rows not overridden by a later call for the same or a wider scope.

    Overridden rows cannot affect the output. Dropping them means that an accidental full-history call costs
    nothing once it has been corrected.
    """
    return (
        _with_last_call_order(call_days)
        .filter("last_turn.call_id = call_id")
        .drop("last_turn")
    )


def call_outcomes(checked_calls: DataFrame) -> DataFrame:
    """For each valid call, count the days on which a later call overwrites its whole scope, and find the latest such call.

    The ``outcome`` is ``standing``, ``partly_overridden`` or ``overridden``. A later call for a narrower scope
    overwrites only its own series, so it does not count as an override.
    """
    overriding_call = "if(last_turn.call_id <> call_id, last_turn, NULL)"
    outcome_sql = """CASE days_overridden WHEN 0 THEN 'standing' WHEN days_claimed THEN 'overridden'
                      ELSE 'partly_overridden' END"""
    return (
        _with_last_call_order(
            materialize(
                union_by_name(
                    explode_call_days(checked_calls, job) for job in ("plan", "load")
                )
            )
        )
        .groupBy("call_id", "job")
        .agg(
            F.count("*").alias("days_claimed"),
            F.expr(f"count({overriding_call}) AS days_overridden"),
            F.expr(f"max({overriding_call}).call_id AS overridden_by"),
        )
        .withColumn("outcome", F.expr(outcome_sql))
    )


@dataclass(frozen=True)
class CallScanFilter:
    """Prunes the daily tables, before any shuffle, to the rows that the queued calls may need.

    The overall date range is pushed down to the scan. Within it, semi joins restrict each scope to the days that
    its own calls read, so a full-history call for one store does not pull in other stores' history.

    ``scopes`` has the date range of each distinct scope. ``kinds`` summarizes it for each scope type present.
    """

    first_days: Period
    first_analyze_day: date | None
    longest_horizon: int
    scopes: DataFrame
    kinds: Mapping[tuple[str, ...], Row]
    broadcast_rows: int

    @classmethod
    def of(
        cls, call_days: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> CallScanFilter | None:
        """Build the filter for ``call_days``, or return None if it is empty.

        A scope type with more than ``broadcast_rows`` distinct scopes is filtered by date range only. A shuffle join
        would save nothing, and it is cheaper to aggregate the rows by day before joining them to the calls.
        """
        per_scope = call_days.groupBy(
            *(F.col(name).alias(f"named_{name}") for name in SERIES_KEY)
        ).agg(
            F.min("first_date").alias("earliest"),
            F.max("first_date").alias("latest"),
            F.max("day_count").alias("longest"),
            F.expr(f"min({_READ_START_DAY}) AS reads_from"),
            F.expr(f"max({_READ_END_DAY}) AS reads_until"),
        )
        summary_template = """struct(count_if({0}) AS scopes,
                            min(if({0}, reads_from, NULL)) AS reads_from,
                            max(if({0}, reads_until, NULL)) AS reads_until)"""
        scopes, metrics = materialize_with_metrics(
            per_scope,
            earliest="min(earliest)",
            latest="max(latest)",
            longest="greatest(max(longest), 1)",
            first_read=f"date_from_unix_date(if(min(reads_from) > {-(2**31)}, min(reads_from), NULL))",
            **{
                scope_type: summary_template.format(_scope_predicate(keys, "named_"))
                for scope_type, keys in _KEYS_BY_SCOPE.items()
            },
        )
        if metrics.earliest is None:
            return None
        scope_stats = {
            keys: metrics[scope_type]
            for scope_type, keys in _KEYS_BY_SCOPE.items()
            if metrics[scope_type].scopes
        }
        first_days = Period.through(metrics.earliest, metrics.latest)
        return cls(
            first_days,
            metrics.first_read,
            metrics.longest,
            scopes,
            scope_stats,
            broadcast_rows,
        )

    def covers(self, date_column: str | None = None) -> Column:
        """Return a predicate for rows in some call's scope and, if ``date_column`` is given, in its date range."""
        return reduce(
            or_,
            (
                self._kind_covers(keys, stats, date_column)
                for keys, stats in self.kinds.items()
            ),
        )

    def _kind_covers(
        self, scope_keys: Sequence[str], stats: Row, date_column: str | None
    ) -> Column:
        if not scope_keys or stats.scopes > self.broadcast_rows:
            return (
                F.unix_date(date_column).between(stats.reads_from, stats.reads_until)
                if date_column
                else F.lit(True)
            )
        matching_scopes = self.scopes.filter(_scope_predicate(scope_keys, "named_"))
        conditions = [
            F.col(f"named_{name}") == F.col(name).outer() for name in scope_keys
        ]
        if date_column:
            conditions.append(
                F.unix_date(F.col(date_column).outer()).between(
                    F.col("reads_from"), F.col("reads_until")
                )
            )
        return F.broadcast(matching_scopes.filter(reduce(and_, conditions))).exists()

    def sale_days(self, sale: DataFrame) -> DataFrame:
        """Return the sales history that forecast calls may use, aggregated by series, date and stored weekday."""
        return (
            history(sale, self.first_days.last_day, self.first_analyze_day)
            .filter(self.covers("sale_date"))
            .groupBy(
                *SERIES_KEY,
                "sale_date",
                F.expr("if(dw BETWEEN 1 AND 7, dw, NULL) AS dw"),
            )
            .agg(
                F.sum("sale_count").alias("sale_count"),
                F.expr("count_if(sale_count <> 0) AS nonzero_rows"),
            )
        )

    def plan_days(self, sales_plan: DataFrame) -> DataFrame:
        """Return the ``planned`` units per series and ``day`` that shipment calls may have to cover."""
        plan_period = Period(
            self.first_days.first_day,
            self.first_days.day_count + self.longest_horizon - 1,
        )
        filtered_plan = sales_plan.filter(plan_period.holds("sale_plan_date")).filter(
            self.covers("sale_plan_date")
        )
        return aggregate_daily_metrics(sales_plan=filtered_plan)


def get_latest_calls(call_days: DataFrame, series: DataFrame) -> DataFrame:
    """Return the latest call and its arguments for each of ``series`` and each ``day`` requested for it.

    Calls are first deduplicated to the latest per scope and day, so a series matches at most four per day:
    one each for itself, its store, its product and the whole chain.
    """
    call = F.struct(
        "called_at", "call_id", "first_date", "first_analyze_date", "day_count"
    )

    def get_latest_by(*scope_keys: str) -> DataFrame:
        return (
            call_days.filter(_scope_predicate(scope_keys))
            .groupBy(*scope_keys, "day")
            .agg(F.max(call).alias("call"))
        )

    # The collected array has only one element per date.
    chain_wide_calls = (
        get_latest_by().agg(F.collect_list(F.struct("day", "call"))).scalar()
    )
    candidates = [
        join_skewed_lookup(series, get_latest_by(*keys), keys)
        for keys in (SERIES_KEY, ["branch_id"], ["product_id"])
    ]
    candidates.append(
        series.withColumn("calls", chain_wide_calls).select(
            *SERIES_KEY, F.inline("calls")
        )
    )
    return (
        union_by_name(candidates)
        .groupBy(*SERIES_KEY, "day")
        .agg(F.max("call").alias("call"))
        .select(*SERIES_KEY, "day", "call.*")
    )


def compute_call_forecasts(calls: DataFrame, sale_days: DataFrame) -> DataFrame:
    """Compute the plan rows for the output of :func:`get_latest_calls`, each from its own call's history window.

    ``days_won`` is a bitmask of the days in a call's week that no later call overrides.
    """
    runs = calls.groupBy(
        *SERIES_KEY, "call_id", "first_date", "first_analyze_date"
    ).agg(F.expr("bit_or(shiftleft(1, datediff(day, first_date))) AS days_won"))
    in_history = "sale_date < first_date AND (first_analyze_date IS NULL OR sale_date >= first_analyze_date)"
    weekday_stats = (
        sale_days.join(disable_broadcast(runs), SERIES_KEY)
        .filter(in_history)
        .groupBy(*SERIES_KEY, "call_id", "first_date", "days_won")
        .agg(*weekday_aggregates("nonzero_rows"))
    )
    return (
        planning_week(weekday_stats, "first_date")
        .filter("bit_get(days_won, datediff(sale_plan_date, first_date)) = 1")
        .select(
            "sale_plan_date",
            "dw",
            *SERIES_KEY,
            forecast_units().alias("sale_plan_count"),
            "call_id",
        )
    )


def compute_call_needs(
    calls: DataFrame,
    scan_filter: CallScanFilter,
    plan_days: DataFrame,
    remain: DataFrame,
    sale: DataFrame,
) -> DataFrame:
    """Compute ``need`` (demand over the call's horizon minus stock) for each planned series in :func:`get_latest_calls`."""
    demand = (
        calls.withColumnRenamed("day", "load_plan_date")
        .join(disable_broadcast(plan_days), SERIES_KEY)
        .filter("datediff(day, load_plan_date) BETWEEN 0 AND day_count - 1")
        .groupBy("load_plan_date", *SERIES_KEY, "call_id")
        .agg(total("planned").alias("demand"))
    )
    remain = remain.filter(scan_filter.covers())
    sale = sale.filter(scan_filter.covers())
    demand_with_stock = with_opening_stock(
        demand, "load_plan_date", scan_filter.first_days, remain, sale
    )
    return demand_with_stock.withColumn("need", F.expr("demand - stock"))
