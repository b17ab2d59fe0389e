"""Opening stock estimation.

Stores count stock at the end of a day, but not every day. Where counts are missing, the latest one is
rolled forward by subtracting later sales. Deliveries are not added, as a planned one may not have arrived.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import Day, Period, parse_date
from shelfcast.functions.arithmetic import at_least_zero, or_zero
from shelfcast.operators.series import (
    SERIES_KEY,
    aggregate_daily_metrics,
    series_day_window,
    union_by_name,
    daily_metrics_by_series,
)
from shelfcast.operators.skew import MAX_BROADCAST_ROWS, disable_broadcast
from shelfcast.sources.scratch import materialize_with_metrics

_INT_MAX = 2**31 - 1
_LOW_32_BITS_MASK = 2**32 - 1
# Stores count at least weekly. A series that needs more days of sales than this is considered stale.
_RECENT_DAYS = 7


def last_report_day(remain: DataFrame) -> Column:
    """Return the latest date in the stock table as a scalar subquery."""
    return remain.agg(F.max("remain_date")).scalar()


def latest_stock(remain: DataFrame, first_day: Day | None = None) -> DataFrame:
    """Return each series' latest non-null count before ``first_day`` (None: no cutoff), taking the lowest on a tie."""
    # Downstream joins would infer the id filters anyway. Applying them here lets all consumers reuse one shuffle.
    counts = remain.filter(
        "remain_count IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL"
    )
    if first_day is not None:
        counts = counts.filter(
            F.col("remain_date") < parse_date(first_day, "first_day")
        )
    # Pack date and count into one BIGINT whose maximum is the latest date, then the lowest count. This
    # uses a hash aggregate, whereas the maximum of a struct would sort the whole table.
    packed = (
        f"shiftleft(bigint(unix_date(remain_date)), 32) + ({_INT_MAX}L - remain_count)"
    )
    return (
        counts.groupBy(*SERIES_KEY)
        .agg(F.expr(f"max({packed}) AS packed"))
        .selectExpr(
            *SERIES_KEY,
            "date_from_unix_date(int(shiftright(packed, 32))) AS remain_date",
            f"int({_INT_MAX}L - (packed & {_LOW_32_BITS_MASK}L)) AS remain_count",
        )
    )


def _filter_sales_after_counts(counts: DataFrame, sale: DataFrame) -> DataFrame:
    """Return the sales of each series in ``counts`` that are dated after its count."""
    count_dates = counts.selectExpr(
        "branch_id AS counted_branch", "product_id AS counted_product", "remain_date"
    )
    join_condition = "branch_id = counted_branch AND product_id = counted_product AND sale_date > remain_date"
    return sale.join(count_dates, F.expr(join_condition), "left_semi")


def _first_date_over_limit(counts: DataFrame, max_rows: int) -> date:
    """Return the first date on which the cumulative row count exceeds ``max_rows``. Collects only one row per date."""
    dates, row_counts = zip(
        *sorted(counts.groupBy("remain_date").count().collect()), strict=True
    )
    return next(
        day
        for day, running_total in zip(dates, accumulate(row_counts), strict=True)
        if running_total > max_rows
    )


def get_counts_and_later_sales(
    remain: DataFrame,
    sale: DataFrame,
    first_day: date,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return each series' latest count before ``first_day``, and the sales that may fall between the two dates.

    The older a date, the fewer series need its sales, so the history is read in up to three date ranges:

    - The last week can affect any series, so it is read in full with a plain date filter.
    - The oldest dates affect at most ``broadcast_rows`` stale series. These are broadcast to a semi join in the
      scan stage, so one very stale series does not cause the history of other series to be shuffled.
    - The range in between exists only if more series than that are stale. It uses a shuffled semi join.
    """
    sale_date = F.col("sale_date")
    stale_cutoff = F.date_sub(F.lit(first_day), _RECENT_DAYS + 1)
    is_stale = F.col("remain_date") < stale_cutoff
    latest_counts, metrics = materialize_with_metrics(
        latest_stock(remain, first_day),
        stale=F.count_if(is_stale),
        oldest=F.min("remain_date"),
    )
    sales = sale.filter(F.col("sale_count") != 0).filter(
        (sale_date > metrics.oldest) & (sale_date < first_day)
    )
    sales_by_range = [sales.filter(sale_date > stale_cutoff)]
    broadcast_cutoff = stale_cutoff
    if metrics.stale > broadcast_rows:
        broadcast_cutoff = _first_date_over_limit(
            latest_counts.filter(is_stale), broadcast_rows
        )
        mid_range_sales = sales.filter(
            (sale_date > broadcast_cutoff) & (sale_date <= stale_cutoff)
        )
        sales_by_range.append(
            _filter_sales_after_counts(
                disable_broadcast(latest_counts.filter(is_stale)), mid_range_sales
            )
        )
    if metrics.stale:
        oldest_counts = F.broadcast(
            latest_counts.filter(F.col("remain_date") < broadcast_cutoff)
        )
        sales_by_range.append(
            _filter_sales_after_counts(
                oldest_counts, sales.filter(sale_date <= broadcast_cutoff)
            )
        )
    return latest_counts, union_by_name(sales_by_range)


def get_counts_with_sales_since(
    remain: DataFrame,
    sale: DataFrame,
    first_day: date,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return :func:`latest_stock` with the units ``sold_since``, using a union and one aggregation to avoid a join.

    Sales are bucketed by age in days. Those older than a week are known to follow the count, so they share the last bucket.
    """
    latest_counts, sales = get_counts_and_later_sales(
        remain, sale, first_day, broadcast_rows
    )
    age = F.least(F.datediff(F.lit(first_day), "sale_date"), F.lit(_RECENT_DAYS))
    count_age = f"datediff(DATE '{first_day}', max(remain_date))"
    bucket_sums = (
        f"if({n} < {count_age}, sum(if(age = {n}, sale_count, 0)), 0)"
        for n in range(1, _RECENT_DAYS + 1)
    )
    return (
        union_by_name(
            [latest_counts, sales.select(*SERIES_KEY, age.alias("age"), "sale_count")]
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("remain_date").alias("remain_date"),
            F.max("remain_count").alias("remain_count"),
            F.expr(" + ".join(bucket_sums)).alias("sold_since"),
        )
        .filter("remain_date IS NOT NULL")
    )


def stock_estimate(
    remain: DataFrame,
    sale: DataFrame,
    first_day: Day,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Estimate the opening ``stock`` on ``first_day`` for every series with an earlier count.

    The latest counts are computed eagerly, as they determine which sales to read; see :func:`get_counts_and_later_sales`.
    ``broadcast_rows`` does not affect the result.
    """
    return deduct_sales_from_stock(
        get_counts_with_sales_since(
            remain, sale, parse_date(first_day, "first_day"), broadcast_rows
        )
    )


def deduct_sales_from_stock(counts: DataFrame) -> DataFrame:
    """Replace ``remain_count`` with ``stock``: the count minus ``sold_since``, floored at 0."""
    return counts.withColumn(
        "stock", at_least_zero(F.col("remain_count") - F.col("sold_since"))
    ).drop("remain_count")


def with_stock(df: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add ``stock`` from a :func:`stock_estimate`. Unmatched rows get 0, with ``has_snapshot`` set to false."""
    return df.join(
        estimate.select(*SERIES_KEY, "stock"), SERIES_KEY, "left"
    ).withColumns(
        {"has_snapshot": F.col("stock").isNotNull(), "stock": or_zero("stock")}
    )


def _roll_stock_forward(daily_metrics: DataFrame) -> DataFrame:
    """Add each day's estimated closing ``stock`` and the ``remain_date`` of the count it is based on."""
    day_window = series_day_window()
    count_date = F.when(F.col("counted").isNotNull(), F.col("day"))
    stock_before_sales = F.last(
        F.col("counted") + F.col("sold_so_far"), ignorenulls=True
    ).over(day_window)
    return daily_metrics.withColumn(
        "sold_so_far", or_zero(F.sum("sold").over(day_window))
    ).withColumns(
        {
            "remain_date": F.max(count_date).over(day_window),
            "stock": at_least_zero(stock_before_sales - F.col("sold_so_far")),
        }
    )


def with_opening_stock(
    df: DataFrame, date_column: str, period: Period, remain: DataFrame, sale: DataFrame
) -> DataFrame:
    """Add the opening ``stock`` for each row's series and date in ``period``, or 0 if the series was never counted.

    Earlier history is first aggregated into one baseline count, dated the day before the period starts.
    """
    requested = df.withColumns(
        {"day": F.date_sub(date_column, 1), "asked": F.lit(True)}
    )
    baseline = get_counts_with_sales_since(remain, sale, period.first_day).select(
        *SERIES_KEY,
        F.date_sub(F.lit(period.first_day), 1).alias("day"),
        F.expr("remain_count - sold_since AS counted"),
    )
    daily_metrics = aggregate_daily_metrics(
        sale=sale.filter(period.holds("sale_date")),
        remain=remain.filter(period.holds("remain_date")),
    )
    return (
        _roll_stock_forward(union_by_name([baseline, daily_metrics, requested]))
        .filter("asked")
        .select(*df.columns, "stock")
    )


def daily_opening_stock(remain: DataFrame, sale: DataFrame) -> DataFrame:
    """Return each series' daily opening stock, from the day after its first count to the day after the last report day."""
    daily_metrics = daily_metrics_by_series(
        sale=sale.filter("sale_count <> 0"), remain=remain
    )
    return (
        _roll_stock_forward(daily_metrics)
        .withColumn("next_change", F.lead("day").over(series_day_window()))
        .withColumn(
            "holds_until",
            F.least("next_change", F.date_add(last_report_day(remain), 1)),
        )
        .filter("remain_date IS NOT NULL AND day < holds_until")
        .withColumn(
            "days_later",
            F.explode(F.sequence(F.lit(1), F.datediff("holds_until", "day"))),
        )
        .selectExpr(
            "date_add(day, days_later) AS stock_date",
            *SERIES_KEY,
            "remain_date",
            "stock",
            "days_later > 1 OR remain_date < day AS is_estimated",
        )
    )
