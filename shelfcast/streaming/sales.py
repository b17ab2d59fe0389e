"""Streaming sales tables built from the till line feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.operators.feeds import (
    SALE_KEY,
    replace_keys,
    aggregate_lines_to_sales,
    filter_invalid_lines,
    filter_valid_lines,
)
from shelfcast.operators.series import SERIES_KEY, aggregate_daily_metrics
from shelfcast.operators.skew import (
    join_skewed_lookup,
    disable_broadcast,
    with_running_totals,
)
from shelfcast.plans.intake import feed_quarantine, line_ledger
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import (
    BIGINT,
    DATE,
    INPUT_SCHEMAS,
    INT,
    MOMENT,
    schema_of,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import collect_distinct_dates, date_filter
from shelfcast.streaming.live_table import LiveTable, make_additive_merge


class LiveDailySales(LiveTable):
    """Units sold per series and day. ``late_count`` is the portion received after the nightly cut-off."""

    name = "live_daily_sales"
    feeds = {"till_line": INPUT_SCHEMAS["till_line"].names}
    schema = schema_of(
        sale_date=DATE,
        dw=INT,
        branch_id=BIGINT,
        product_id=BIGINT,
        sale_count=BIGINT,
        late_count=BIGINT,
    )
    split_by = ("sale_date",)

    def __init__(self, database: Database, cut_off_hour: int = 3) -> None:
        super().__init__(database)
        self.cut_off_hour = validate_integer(cut_off_hour, "cut_off_hour", at_least=0)
        self.ledger = line_ledger(
            database, self.state("lines"), [*SERIES_KEY, "quantity", "received_at"]
        )
        self.quarantine = feed_quarantine(database, self.name, "till_line")

    def update(self, batch_id: int, till_line: DataFrame) -> None:
        self.quarantine.admit(filter_invalid_lines(till_line))
        self.ledger.admit(filter_valid_lines(till_line))
        cut_off = F.expr(
            f"CAST(day AS TIMESTAMP_NTZ) + INTERVAL {24 + self.cut_off_hour} HOURS"
        )
        late_units = F.sum(
            F.when(F.col("received_at") >= cut_off, F.col("quantity")).otherwise(0)
        )
        for batch in self.ledger.unbooked(self.table):
            totals = aggregate_lines_to_sales(
                batch.rows, late_units.alias("late_count")
            )
            self.table.merge(
                totals, make_additive_merge("sale_count", "late_count"), batch.name
            )


class DemandWindows(LiveTable):
    """Chain-wide line count and units per product over sliding windows (by default one hour, every 15 minutes)."""

    name = "demand_windows"
    feeds = {"till_line": ["line_id", "sold_at", "product_id", "quantity"]}
    schema = schema_of(
        product_id=BIGINT,
        window_start=MOMENT,
        window_end=MOMENT,
        line_count=BIGINT,
        units=BIGINT,
        day=DATE,
    )
    split_by = ("day",)
    bookkeeping = ("day",)

    def __init__(
        self, database: Database, length: str = "60 minutes", step: str = "15 minutes"
    ) -> None:
        super().__init__(database)
        self.window = F.window("sold_at", length, step)
        self.ledger = line_ledger(
            database, self.state("lines"), ["product_id", "quantity"]
        )

    def update(self, batch_id: int, till_line: DataFrame) -> None:
        self.ledger.admit(filter_valid_lines(till_line))
        for batch in self.ledger.unbooked(self.table):
            window_totals = (
                batch.rows.groupBy("product_id", self.window)
                .agg(F.count("*").alias("line_count"), F.sum("quantity").alias("units"))
                .selectExpr(
                    "*", "window.start AS window_start", "window.end AS window_end"
                )
                .withColumn("day", F.to_date("window_start"))
            )
            self.table.merge(
                window_totals, make_additive_merge("line_count", "units"), batch.name
            )


def plan_overruns(
    distinct_lines: DataFrame, sales_plan: DataFrame, limit_percent: int
) -> DataFrame:
    """Return each series and day whose sales exceed ``limit_percent`` of the plan, with the time they first did."""
    lines = distinct_lines.select(
        F.to_date("sold_at").alias("sale_date"), *SERIES_KEY, "sold_at", "quantity"
    )
    daily_plan = aggregate_daily_metrics(sales_plan=sales_plan).toDF(
        *SERIES_KEY, "sale_date", "planned_units"
    )
    overruns = materialize(
        lines.groupBy(*SERIES_KEY, "sale_date")
        .agg(F.sum("quantity").alias("sold_units"))
        .join(disable_broadcast(daily_plan), [*SERIES_KEY, "sale_date"])
        .filter(
            f"planned_units > 0 AND sold_units * 100 > planned_units * {limit_percent}"
        )
    )
    alert_columns = [*SALE_KEY, "planned_units", "sold_units"]
    units_by_timestamp = (
        join_skewed_lookup(lines, overruns, SALE_KEY)
        .groupBy(*alert_columns, "sold_at")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        with_running_totals(
            units_by_timestamp, SALE_KEY, ["sold_at"], sold_so_far="quantity"
        )
        .filter(f"sold_so_far * 100 > planned_units * {limit_percent}")
        .groupBy(*alert_columns)
        .agg(F.min("sold_at").alias("crossed_at"))
    )


class PlanOverrunAlerts(LiveTable):
    """One alert per series and day on which sales exceed ``limit_percent`` of the plan.

    A late-arriving line can move ``crossed_at`` earlier, so the series and days affected by a batch
    are recomputed from all their lines.
    """

    name = "plan_overruns"
    feeds = {"till_line": ["line_id", "sold_at", *SERIES_KEY, "quantity"]}
    schema = schema_of(
        sale_date=DATE,
        branch_id=BIGINT,
        product_id=BIGINT,
        planned_units=BIGINT,
        sold_units=BIGINT,
        crossed_at=MOMENT,
    )
    split_by = ("sale_date",)

    def __init__(self, database: Database, limit_percent: int = 150) -> None:
        super().__init__(database)
        self.limit_percent = validate_integer(
            limit_percent, "limit_percent", at_least=1
        )
        self.ledger = line_ledger(database, self.state("lines"))

    def update(self, batch_id: int, till_line: DataFrame) -> None:
        self.ledger.admit(filter_valid_lines(till_line).filter("quantity > 0"))
        for batch in self.ledger.unbooked(self.table):
            dates = collect_distinct_dates(batch.rows, "day")
            lines = batch.rows
            if batch.number > 0:
                affected_keys = batch.rows.select("day", *SERIES_KEY).distinct()
                lines = join_skewed_lookup(
                    self.ledger.table.read(dates),
                    affected_keys,
                    affected_keys.columns,
                    "left_semi",
                )
            plan = self.database["stored_sales_plan"].filter(
                date_filter("sale_plan_date", dates)
            )
            alerts = plan_overruns(lines, plan, self.limit_percent)
            self.table.merge(alerts, partial(replace_keys, key=SALE_KEY), batch.name)
