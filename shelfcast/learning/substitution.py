"""Estimate demand substitution during stockouts and correct the sales history for it.

When a product is sold out, shoppers buy another from the same *family*, such as another brand of oat drink.
On a stockout day the product therefore sells less than expected, and the rest of its family sells more.
A product's *substitution rate* is the regression slope of that surplus on its shortfall. Shortfalls and
surpluses are aggregated per *shelf* (store, day and family), which avoids a pairwise join of products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import at_least_zero, or_zero, safe_divide, total
from shelfcast.functions.dates import weekday
from shelfcast.learning.storage import report_metrics
from shelfcast.operators.portions import PartitionPlan, deal, repartition_by_date
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import materialize, materialize_with_metrics
from shelfcast.sources.table import Table

_SHELF_KEYS = ["branch_id", "day", "family"]
# Slots in a packed week: 1 to 7 for the weekdays, and 0 for rows with a null date.
_SLOTS = range(8)
# Additive smoothing, in units sold, that shrinks a day's sales index toward 1 at low volumes.
_INDEX_PRIOR = 30
# Prior standard deviation of a product's rate around its family's rate.
_RATE_PRIOR_STDDEV = 0.15
# A family's rate is significant only with enough stockouts and a slope enough standard errors above 0.
_MIN_STOCKOUTS = 10
_MIN_STANDARD_ERRORS = 2


def extract_product_families(product: DataFrame) -> DataFrame:
    """Derive each product's ``family`` from its name by stripping the leading brand and the pack size.

    For example, "Orvmov Pea Soup 450" maps to "pea soup". The family is null if nothing remains of the name.
    """
    normalized_name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\d+|[^\w]+", " "))
    family = F.trim(
        F.regexp_replace(F.regexp_replace(normalized_name, r"^\S+", ""), " +", " ")
    )
    return product.select("product_id", F.nullif(family, F.lit("")).alias("family"))


def _smoothed_index(sold: Column, baseline: Column) -> Column:
    return (at_least_zero(sold) + _INDEX_PRIOR) / (
        at_least_zero(baseline) + _INDEX_PRIOR
    )


def _is_sold_out(stock_expr: str) -> Column:
    return F.expr(f"coalesce(min({stock_expr}) <= 0, false) AS is_sold_out")


def _build_daily_sales(sale: DataFrame, remain: DataFrame) -> DataFrame:
    """Aggregate per series and day. ``sold`` is 0 if there are no sale rows, and null if all their counts are null."""
    sales = sale.selectExpr(
        *SERIES_KEY, "sale_date AS day", "sale_count", "1 AS sale_row"
    )
    records = union_by_name(
        [
            sales,
            remain.selectExpr(
                *SERIES_KEY, "remain_date AS day", "remain_count"
            ).dropna(),
        ]
    )
    sold = F.expr("if(count(sale_row) > 0, sum(sale_count), 0) AS sold")
    return PartitionPlan.of(records, *SERIES_KEY).aggregate(
        records, [*SERIES_KEY, "day"], sold, _is_sold_out("remain_count")
    )


def _build_study_daily_sales(shelf_day: DataFrame) -> DataFrame:
    """Like :func:`_build_daily_sales`, for reports with both sales and stock. Keeps each day's maximum sales."""
    reports = shelf_day.withColumnRenamed("shelf_date", "day")
    sold = F.expr("bigint(max(sale_count)) AS sold")
    stock_expr = (
        "if(branch_id IS NULL OR product_id IS NULL OR day IS NULL, NULL, remain_count)"
    )
    return PartitionPlan.of(reports, *SERIES_KEY).aggregate(
        reports, [*SERIES_KEY, "day"], sold, _is_sold_out(stock_expr)
    )


def _pack_by_week(daily_sales: DataFrame) -> DataFrame:
    """Pivot to one row per series and ``week``, with sales per slot and ``recorded`` and ``sold_out`` bitmasks."""
    return (
        daily_sales.withColumn("slot", or_zero(weekday("day")))
        .groupBy(*SERIES_KEY, F.expr("day - slot AS week"))
        .agg(
            *(
                F.expr(f"max(if(slot = {slot}, sold, NULL)) AS sold_{slot}")
                for slot in _SLOTS
            ),
            F.expr("bit_or(shiftleft(1, slot)) AS recorded"),
            F.expr("bit_or(shiftleft(int(is_sold_out), slot)) AS sold_out"),
        )
    )


def _with_baseline_sales(daily_sales: DataFrame, families: DataFrame) -> DataFrame:
    """Add each series' baseline sales for the weekday as ``usual``.

    The baseline uses days on which the family had no stockout in the store (``is_calm``), because other days
    include the losses and gains being estimated. A product without a family is treated as its own family.

    The window functions run over packed weeks, so they sort up to seven times fewer rows.
    """
    shelf_window = Window.partitionBy("branch_id", "week", "family")
    series_window = Window.partitionBy(*SERIES_KEY, "family")
    sales = [F.col(f"sold_{slot}") for slot in _SLOTS]
    in_stock_sales = [
        F.expr(f"if(getbit(disturbed, {slot}) = 0, sold_{slot}, NULL)")
        for slot in _SLOTS
    ]

    def sum_and_count(values: list[Column]) -> tuple[Column, Column]:
        """Return the sum and count of the non-null ``values`` across all weeks of the series."""
        non_null_flags = (value.isNotNull().cast("int") for value in values)
        return F.sum(sum(map(or_zero, values), F.lit(0).cast("bigint"))).over(
            series_window
        ), F.sum(sum(non_null_flags)).over(series_window)

    in_stock_units, in_stock_days = zip(
        *(sum_and_count([value]) for value in in_stock_sales), strict=True
    )
    baselines = (
        at_least_zero(F.expr(f"(calm_units[{slot}] + level) / (calm_days[{slot}] + 1)"))
        for slot in _SLOTS
    )
    weeks, metrics = materialize_with_metrics(
        _pack_by_week(daily_sales), days="coalesce(sum(bit_count(recorded)), 0)"
    )
    weeks_with_family = weeks.join(families, "product_id", "left").withColumn(
        "family", F.expr("coalesce(string(family), concat('product ', product_id))")
    )
    return (
        deal(weeks_with_family, metrics.days, "branch_id", "family")
        .withColumn("disturbed", F.bit_or("sold_out").over(shelf_window))
        .withColumns(
            {
                "level": F.coalesce(
                    safe_divide(*sum_and_count(in_stock_sales)),
                    safe_divide(*sum_and_count(sales)),
                ),
                "calm_units": F.array(*in_stock_units),
                "calm_days": F.array(*in_stock_days),
            }
        )
        .withColumns({"sold": F.array(*sales), "usual": F.array(*baselines)})
        .withColumn("slot", F.explode(F.lit(list(_SLOTS))))
        .filter("getbit(recorded, slot) = 1")
        .selectExpr(
            *SERIES_KEY,
            "week + slot AS day",
            "family",
            "sold[slot] AS sold",
            "getbit(sold_out, slot) = 1 AS is_sold_out",
            "getbit(disturbed, slot) = 0 AS is_calm",
            "usual[slot] AS usual",
        )
    )


def with_expected_sales(daily_sales: DataFrame, families: DataFrame) -> DataFrame:
    """Add ``expected`` units to ``daily_sales``, which has ``sold`` and ``is_sold_out`` per series and ``day``.

    Expected sales are the series' baseline scaled by the product's sales index in the other stores that day,
    which controls for promotions and holidays. ``shortfall`` is the amount below expected on a stockout day, and
    ``surplus`` is sales minus expected on an in-stock day; both are null if ``sold`` is null. ``is_calm`` is true
    if the family had no stockout in the store that day.
    """
    daily_sales = materialize(_with_baseline_sales(daily_sales, families))
    in_stock_sold, in_stock_baseline = (
        F.expr(f"if(is_calm AND sold IS NOT NULL, {name}, 0)")
        for name in ("sold", "usual")
    )
    chain_totals = materialize(
        daily_sales.groupBy("product_id", "day").agg(
            F.sum(in_stock_sold).alias("chain_sold"),
            F.sum(in_stock_baseline).alias("chain_usual"),
        )
    )
    other_stores_index = _smoothed_index(
        F.col("chain_sold") - in_stock_sold, F.col("chain_usual") - in_stock_baseline
    )
    join_key = F.struct("product_id", "day")
    # Deduplicating proves the join key unique, so Spark can eliminate the join when ``expected`` is not used.
    keyed_totals = chain_totals.select(
        join_key.alias("_key"), "chain_sold", "chain_usual"
    ).dropDuplicates(["_key"])
    return (
        daily_sales.join(keyed_totals, join_key == F.col("_key"), "left")
        .withColumn("expected", F.col("usual") * other_stores_index)
        .selectExpr(
            *SERIES_KEY,
            "day",
            "family",
            "sold",
            "is_sold_out",
            "is_calm",
            "expected",
            "if(is_sold_out, greatest(expected, sold), sold) - sold AS shortfall",
            "sold - if(is_sold_out, sold, expected) AS surplus",
            "if(is_sold_out, 0, expected) AS on_offer",
        )
    )


def filter_stockout_shelves(daily_sales: DataFrame) -> DataFrame:
    """Filter :func:`with_expected_sales` output to shelves with a stockout, partitioned by store, day and family."""
    stockout_shelves = daily_sales.filter("NOT is_calm")
    return deal(stockout_shelves, stockout_shelves.count(), *_SHELF_KEYS)


def fit_substitution_rates(daily_sales: DataFrame) -> DataFrame:
    """Estimate the fraction of each product's shortfall that moved to other products in its family.

    Only products that sold out while another in the family was in stock get a rate. Weighted least squares
    gives a slope per family and per product. The rate is 0 if the family's slope is not significant; otherwise
    the product's slope is shrunk toward the family's according to its precision. A shelf with any null sales
    is excluded for that day.
    """
    daily_sales = filter_stockout_shelves(daily_sales)
    shelf_totals = daily_sales.groupBy(*_SHELF_KEYS).agg(
        F.sum("shortfall").alias("all_shortfall"),
        F.sum("surplus").alias("all_surplus"),
        F.sum("on_offer").alias("offered"),
        F.expr("every(sold IS NOT NULL) AS is_known"),
    )
    # The variance of a shelf's surplus is roughly its expected sales plus an overdispersion term.
    weight = F.col("shortfall") / (
        1 + F.col("offered") + F.col("offered") * F.col("offered") / 20
    )
    product_stats = (
        daily_sales.filter("shortfall > 0")
        .join(
            shelf_totals.filter("is_known AND all_shortfall > 0 AND offered > 0"),
            _SHELF_KEYS,
        )
        .withColumns(
            {"x": weight * F.col("all_shortfall"), "y": weight * F.col("all_surplus")}
        )
        .groupBy("product_id", "family")
        .agg(
            F.count("*").alias("sell_outs"),
            *(
                F.expr(f"sum({' * '.join(term)}) AS {term}")
                for term in ("x", "y", "xx", "xy", "yy")
            ),
        )
    )
    family_window = Window.partitionBy("family")
    residual_sum_squares = at_least_zero(
        F.expr("yy - 2 * slope * xy + slope * slope * xx")
    )
    is_significant = (F.sum("sell_outs").over(family_window) >= _MIN_STOCKOUTS) & (
        F.col("slope") > F.col("standard_error") * _MIN_STANDARD_ERRORS
    )
    product_weight = _RATE_PRIOR_STDDEV**2 / (
        _RATE_PRIOR_STDDEV**2 + F.col("dispersion") / F.col("x")
    )
    rate = F.col("slope") + product_weight * (F.col("y") / F.col("x") - F.col("slope"))
    return (
        product_stats.withColumn("family_x", F.sum("x").over(family_window))
        .withColumn("slope", F.sum("y").over(family_window) / F.col("family_x"))
        .withColumn(
            "dispersion",
            F.sum(residual_sum_squares).over(family_window) / F.col("family_x"),
        )
        .withColumn("standard_error", F.sqrt(F.col("dispersion") / F.col("family_x")))
        .select(
            "product_id",
            "family",
            "sell_outs",
            F.col("slope").alias("family_slope"),
            "standard_error",
            F.when(is_significant, F.least(at_least_zero(rate), F.lit(1.0)))
            .otherwise(0.0)
            .alias("substitution_rate"),
        )
    )


def estimate_true_demand(
    daily_sales: DataFrame, rates: DataFrame, by: str = "product_id"
) -> DataFrame:
    """Estimate daily ``demand_units`` as sales plus ``lost_units`` (stockouts) minus ``gained_units`` (substitution).

    ``moved_units`` is the part of the loss that went to other products in the family. It is allocated in
    proportion to their expected sales, and each product's gain is capped at its actual sales. Null sales yield
    null for all these columns. ``rates`` has a ``substitution_rate`` for each value of the join key ``by``.
    """
    shelf_window = Window.partitionBy(*_SHELF_KEYS)
    sales_with_rates = daily_sales.join(
        rates.select(by, "substitution_rate"), by, "left"
    ).fillna(0.0, "substitution_rate")
    stockout_shelves = (
        filter_stockout_shelves(sales_with_rates)
        .withColumn("offered", F.sum("on_offer").over(shelf_window))
        .withColumn(
            "moved", F.expr("shortfall * if(offered > 0, substitution_rate, 0)")
        )
        .withColumn(
            "share",
            F.sum("moved").over(shelf_window)
            * or_zero(safe_divide("on_offer", "offered")),
        )
    )
    # Shelves without a stockout have no shortfall to allocate, so their rows skip the shuffle.
    zero_or_null = F.when(F.col("sold").isNotNull(), 0.0)
    in_stock_shelves = sales_with_rates.filter("is_calm").withColumns(
        dict.fromkeys(["shortfall", "moved", "share"], zero_or_null)
    )
    return (
        union_by_name([stockout_shelves, in_stock_shelves])
        .withColumn(
            "gained",
            F.when(F.col("sold").isNotNull(), F.least("share", at_least_zero("sold"))),
        )
        .selectExpr(
            "day AS sale_date",
            *SERIES_KEY,
            "sold AS sale_count",
            "is_sold_out",
            "substitution_rate",
            "shortfall AS lost_units",
            "moved AS moved_units",
            "gained AS gained_units",
            "sold + shortfall - gained AS demand_units",
        )
    )


def _load_families(database: Database) -> DataFrame:
    if "product_family" in database:
        return database["product_family"].withColumnRenamed("family_id", "family")
    return extract_product_families(database["product"])


def _fit_and_clean_history(
    database: Database,
    daily_sales: DataFrame,
    dates: DataFrame,
    model_name: str,
    table_name: str,
) -> Table:
    rates = database.save(f"models/{model_name}", fit_substitution_rates(daily_sales))
    history = repartition_by_date(
        estimate_true_demand(daily_sales, rates.read()),
        "sale_date",
        *SERIES_KEY,
        dates=dates,
    )
    cleaned = database.save(table_name, history, "sale_date", arranged=True)
    totals = (
        total(name).alias(name)
        for name in ("sale_count", "lost_units", "moved_units", "gained_units")
    )
    report_metrics(database, model_name, cleaned.read().agg(*totals))
    return cleaned


def learn_substitution(database: Database, families: DataFrame | None = None) -> Table:
    """Store the rates in ``models/substitution`` and the cleaned history in ``clean_sales``.

    ``families`` maps each ``product_id`` to one ``family``. By default that is the table ``product_family``,
    or without it what the names say.
    """
    families = _load_families(database) if families is None else families
    sale = database["sale"]
    remain = database["remain"]
    daily_sales = with_expected_sales(_build_daily_sales(sale, remain), families)
    dates = sale.select("sale_date").union(remain.select("remain_date"))
    return _fit_and_clean_history(
        database, daily_sales, dates, "substitution", "clean_sales"
    )


def learn_from_shelf_study(database: Database) -> Table:
    """Fit substitution rates on the daily ``shelf_day`` reports and save the cleaned history to ``clean_shelf_sales``.

    Resent reports are deduplicated, so their sales are not double counted.
    """
    reports = database["shelf_day"]
    daily_sales = with_expected_sales(
        _build_study_daily_sales(reports), _load_families(database)
    )
    return _fit_and_clean_history(
        database,
        daily_sales,
        reports.select("shelf_date"),
        "shelf_substitution",
        "clean_shelf_sales",
    )
