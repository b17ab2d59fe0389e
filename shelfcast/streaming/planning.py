"""Streaming forecasts and load plans, updated incrementally from the input feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, Period, validate_integer
from shelfcast.functions.arithmetic import total
from shelfcast.functions.boxes import how_many_boxes
from shelfcast.operators.feeds import (
    IS_INVALID_LINE,
    filter_invalid_messages,
    newest,
    replace_keys,
    filter_valid_lines,
    filter_valid_counts,
)
from shelfcast.operators.forecast import sales_plan
from shelfcast.operators.loads import net_requirement
from shelfcast.operators.packaging import (
    IS_SHIPPABLE,
    IS_UNSHIPPABLE,
    round_to_boxes,
    with_box_size,
)
from shelfcast.operators.series import SERIES_KEY
from shelfcast.operators.skew import broadcast_if_small, join_skewed_lookup
from shelfcast.plans.intake import book_till_lines, feed_quarantine, merge_stock_counts
from shelfcast.sources.database import Database
from shelfcast.sources.schemas import (
    BIGINT,
    DATE,
    INPUT_SCHEMAS,
    INT,
    MOMENT,
    extend_schema,
    schema_of,
)
from shelfcast.sources.scratch import materialize, materialize_with_metrics
from shelfcast.sources.table import Table, collect_distinct_dates, date_filter
from shelfcast.streaming.live_table import LiveTable, store_bucket

log = logging.getLogger(__name__)

_SHIPMENT_KEY = ["load_plan_date", *SERIES_KEY]
_NEED_SCHEMA = schema_of(
    load_plan_date=DATE,
    branch_id=BIGINT,
    product_id=BIGINT,
    demand=BIGINT,
    stock=BIGINT,
)


class RollingForecast(LiveTable):
    """Seven-day forecast following the latest sale date, based on the last ``history_days`` of sales.

    A batch that advances the latest sale date triggers a full recompute. Any other batch recomputes
    only the series it contains.
    """

    name = "rolling_forecast"
    feeds = {"sale": INPUT_SCHEMAS["sale"].names}
    schema = INPUT_SCHEMAS["stored_sales_plan"]
    split_by = ("sale_plan_date",)

    def __init__(self, database: Database, history_days: int = 35) -> None:
        super().__init__(database)
        self.history_days = validate_integer(history_days, "history_days", at_least=1)
        self.history = self.journal("history", INPUT_SCHEMAS["sale"], "sale_date")

    def update(self, batch_id: int, sale: DataFrame) -> None:
        batch_max_date = sale.agg(F.max("sale_date")).first()[0]
        if batch_max_date is None:
            return
        latest_date = max(
            [batch_max_date, *map(date.fromisoformat, self.history.dates())]
        )
        forecast_week = Period.week(latest_date + timedelta(1))
        history_period = Period.before(forecast_week.first_day, self.history_days)
        new_sales = sale.filter(history_period.holds("sale_date"))
        self.history.put(new_sales.withColumn("batch", F.lit(batch_id)))

        history = self.history.read(history_period.dates())
        if self.table.dates() != [str(day) for day in forecast_week.dates()]:
            self.table.overwrite(sales_plan(history, forecast_week.first_day))
            return
        affected_history = join_skewed_lookup(
            history, new_sales.select(SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
        )
        self.table.merge(
            sales_plan(affected_history, forecast_week.first_day),
            lambda existing, redone: replace_keys(
                existing, redone, ["sale_plan_date", *SERIES_KEY]
            ),
        )


class LiveLoadPlan(LiveTable):
    """Next-morning shipment per series, recomputed whenever its store sends or corrects a stock count.

    Each row keeps the ``received_at`` of its count, so an out-of-order message never overwrites a newer one.
    """

    name = "live_load_plan"
    feeds = {"stock_message": INPUT_SCHEMAS["stock_message"].names}
    schema = schema_of(
        load_plan_date=DATE,
        branch_id=BIGINT,
        product_id=BIGINT,
        message_id=BIGINT,
        stock=INT,
        demand=BIGINT,
        box_count=BIGINT,
        received_at=MOMENT,
    )
    split_by = ("load_plan_date",)
    bookkeeping = ("received_at",)

    def __init__(self, database: Database, day_count: int = 3) -> None:
        super().__init__(database)
        self.day_count = validate_integer(day_count, "day_count", at_least=1)
        self.quarantine = feed_quarantine(database, self.name, "stock_message")

    def update(self, batch_id: int, stock_message: DataFrame) -> None:
        self.quarantine.admit(filter_invalid_messages(stock_message))
        counts = filter_valid_counts(stock_message).selectExpr(
            "date_add(remain_date, 1) AS load_plan_date",
            *SERIES_KEY,
            "remain_count AS stock",
            "message_id",
            "received_at",
        )
        self.table.merge(
            self._replan(newest(counts, _SHIPMENT_KEY)),
            lambda existing, updates: newest(
                existing.unionByName(updates), _SHIPMENT_KEY
            ),
        )

    def _replan(self, counts: DataFrame) -> DataFrame:
        counts = materialize(counts)
        horizon = counts.withColumn(
            "sale_plan_date",
            F.explode(
                F.sequence(
                    "load_plan_date", F.date_add("load_plan_date", self.day_count - 1)
                )
            ),
        )
        dates = collect_distinct_dates(horizon, "sale_plan_date")
        plan = self.database["stored_sales_plan"].filter(
            date_filter("sale_plan_date", dates)
        )
        requirements = (
            join_skewed_lookup(plan, horizon, ["sale_plan_date", *SERIES_KEY])
            .groupBy(*counts.columns)
            .agg(total("sale_plan_count").alias("demand"))
            .withColumn("need", F.col("demand") - F.col("stock"))
        )
        return round_to_boxes(
            requirements, self.database["product"], self.database["box_type"]
        )


class NextShipment(LiveTable):
    """End-to-end streaming pipeline: ingest both feeds, forecast sales, and plan the next day's shipment.

    Maintains ``sale``, ``remain`` and ``next_forecast`` in the target, in addition to its own table. A batch
    that advances the latest sale date triggers a full recompute. Any other batch recomputes only the series it
    contains, and rewrites only their store bucket partitions in the forecast and shipment tables.
    """

    name = "next_shipment"
    feeds = {feed: INPUT_SCHEMAS[feed].names for feed in ("till_line", "stock_message")}
    schema = extend_schema(_NEED_SCHEMA, box_count=BIGINT, store_bucket=INT)
    split_by = ("store_bucket",)
    bookkeeping = ("store_bucket",)

    def __init__(
        self, database: Database, history_days: int = 35, day_count: int = 3
    ) -> None:
        super().__init__(database)
        self.history_days = validate_integer(history_days, "history_days", at_least=1)
        self.day_count = validate_integer(day_count, "day_count", at_least=1)
        if day_count > 7:
            raise BadArgument(
                f"day_count {day_count} is longer than the week that is forecast"
            )
        forecast_schema = extend_schema(
            INPUT_SCHEMAS["stored_sales_plan"], sale_plan_count=BIGINT, store_bucket=INT
        )
        self.forecast = database.output(
            "next_forecast", forecast_schema, *self.split_by
        )
        self.unshippable = database.output(
            f"quarantine/{self.name}",
            extend_schema(_NEED_SCHEMA, store_bucket=INT),
            *self.split_by,
        )

    def arrivals(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Split a batch by feed, materializing stock messages and invalid lines in a single pass.

        Valid lines make up most of a batch, so this avoids rescanning them each time the other rows are used.
        """
        materialized_feeds = super().arrivals(
            materialize(batch_df.filter(f"feed = 'stock_message' OR {IS_INVALID_LINE}"))
        )
        return super().arrivals(batch_df) | {
            "stock_message": materialized_feeds["stock_message"],
            "unusable": materialized_feeds["till_line"],
        }

    def update(
        self,
        batch_id: int,
        till_line: DataFrame,
        stock_message: DataFrame,
        unusable: DataFrame | None = None,
    ) -> None:
        sale = book_till_lines(self.database, till_line, unusable=unusable)
        remain = merge_stock_counts(self.database, stock_message)
        if not (sale_dates := sale.dates()):
            return
        first_day = date.fromisoformat(sale_dates[-1]) + timedelta(1)
        # The shipment table is written last, so if it is up to date for this day, so are the other two tables.
        if self.table.read().select("load_plan_date").first() != (first_day,):
            self._replan(sale.read(), remain.read(), first_day, Table.overwrite)
            return
        batch_keys = (
            filter_valid_lines(till_line)
            .select(SERIES_KEY)
            .union(filter_valid_counts(stock_message).select(SERIES_KEY))
        )
        affected_keys, metrics = materialize_with_metrics(
            batch_keys.distinct(), series="count(*)"
        )
        if metrics.series:
            affected_keys = broadcast_if_small(affected_keys, metrics.series)
            sales, counts = (
                join_skewed_lookup(table.read(), affected_keys, SERIES_KEY, "left_semi")
                for table in (sale, remain)
            )
            self._replan(sales, counts, first_day, _overwrite_series)

    def _replan(
        self,
        sales: DataFrame,
        counts: DataFrame,
        first_day: date,
        write: Callable[[Table, DataFrame], None],
    ) -> None:
        plan = materialize(
            sales_plan(sales, first_day, first_day - timedelta(self.history_days))
        )
        write(self.forecast, plan.withColumn("store_bucket", store_bucket()))
        requirements = net_requirement(
            plan, counts, sales, Period(first_day, self.day_count)
        )
        requirements = with_box_size(
            requirements, self.database["product"], self.database["box_type"]
        )
        requirements, metrics = materialize_with_metrics(
            requirements, set_aside=f"count_if({IS_UNSHIPPABLE})"
        )
        requirements = requirements.withColumns(
            {"load_plan_date": F.lit(first_day), "store_bucket": store_bucket()}
        )
        write(self.unshippable, requirements.filter(IS_UNSHIPPABLE))
        if metrics.set_aside:
            log.warning(
                "%d series have no usable box; see %s",
                metrics.set_aside,
                self.unshippable.path,
            )
        write(
            self.table,
            requirements.filter(IS_SHIPPABLE).withColumn(
                "box_count", how_many_boxes("need")
            ),
        )


def _overwrite_series(table: Table, redone: DataFrame) -> None:
    table.merge(
        redone, lambda existing, updates: replace_keys(existing, updates, SERIES_KEY)
    )
