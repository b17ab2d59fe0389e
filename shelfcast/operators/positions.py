"""Stock positions: the state needed for incremental stock estimates, in one row per series.

A series' latest stock count can be arbitrarily old, so an estimate from the daily tables scans the full count history.
A start-of-day position stores that count and the units sold since. Any later position can be derived from it and the
intervening days, so a daily run reads only a few days of counts and sales regardless of history length.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument, Day, Period, Scope, parse_date
from shelfcast.functions.arithmetic import or_zero
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    union_by_name,
)
from shelfcast.operators.stock import (
    get_counts_with_sales_since,
    deduct_sales_from_stock,
)


@dataclass(frozen=True)
class StockPosition:
    """The ``remain_date``, ``remain_count`` and ``sold_since`` of each previously counted series at the start of ``day``.

    The count and sales are stored separately because returns can increase stock that an estimate has clamped to 0.
    """

    day: date
    rows: DataFrame

    @classmethod
    def from_history(
        cls, remain: DataFrame, sale: DataFrame, day: Day
    ) -> StockPosition:
        as_of_date = parse_date(day, "day")
        return cls(as_of_date, get_counts_with_sales_since(remain, sale, as_of_date))

    def within(self, scope: Scope) -> StockPosition:
        return StockPosition(self.day, scope.narrow(self.rows))

    def advanced(self, remain: DataFrame, sale: DataFrame, day: Day) -> StockPosition:
        """Roll the position forward to ``day`` without rereading counts and sales from before its current date.

        No join is needed: the intervening days are aggregated per series and date, then unioned with this position.
        """
        as_of_date = parse_date(day, "day")
        if as_of_date < self.day:
            raise BadArgument(
                f"the stock position of {self.day} cannot be taken back to {as_of_date}"
            )
        if as_of_date == self.day:
            return self
        incremental_period = Period(self.day, (as_of_date - self.day).days)
        sale = sale.filter(incremental_period.holds("sale_date"))
        remain = remain.filter(incremental_period.holds("remain_date"))
        previous_state = self.rows.selectExpr(
            *SERIES_KEY, "remain_date AS day", "remain_count AS counted", "sold_since"
        )
        latest_count_date = F.max(F.expr("if(counted IS NULL, NULL, day)")).over(
            Window.partitionBy(*SERIES_KEY)
        )
        updated_state = (
            union_by_name(
                [
                    previous_state,
                    aggregate_daily_metrics(sale=sale, remain=remain).dropna(
                        subset=SERIES_KEY
                    ),
                ]
            )
            .withColumn("remain_date", latest_count_date)
            .filter("day >= remain_date")
            .groupBy(*SERIES_KEY, "remain_date")
            .agg(
                F.min("counted").alias("remain_count"),
                or_zero(F.sum(F.expr("if(day = remain_date, sold_since, sold)"))).alias(
                    "sold_since"
                ),
            )
        )
        return StockPosition(as_of_date, updated_state)

    def estimate(self) -> DataFrame:
        """Return the same result as :func:`~shelfcast.operators.stock.stock_estimate` for this position's date."""
        return deduct_sales_from_stock(self.rows)
