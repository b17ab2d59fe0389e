"""Allocate distribution centre stock and outbound capacity to store orders.

Allocation runs in rounds. In round n, every open order sends a request to its store's nth nearest centre. The centre
first caps the requests for each product at its remaining stock, then caps all requests together at its remaining
capacity for the day. Both caps use the largest remainder method: shares are prorated and rounded down, and leftover
boxes go one each to the largest remainders, with ties broken by lowest store id and then lowest product id.

Stock and capacity are read once and filtered to the supply rows (``shelves``, one per date, centre and product) that
some order can request. Each later round reads only the previous round's output: the open orders, and the supply rows
that still have boxes and can still be requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import prorate_with_remainder
from shelfcast.operators.portions import PartitionPlan, deal
from shelfcast.operators.series import SERIES_KEY, union_by_name
from shelfcast.operators.warehouse import allocate_proportionally
from shelfcast.sources.scratch import materialize, materialize_with_metrics

ORDER = ["load_plan_date", *SERIES_KEY]
_CENTRE_DAY_KEY = ["load_plan_date", "centre_id"]
_CENTRE_STOCK_KEY = [*_CENTRE_DAY_KEY, "product_id"]
# The stock and capacity constraints applied in each round, as (grouping key, limit column).
_SUPPLY_CONSTRAINTS = ((_CENTRE_STOCK_KEY, "held"), (_CENTRE_DAY_KEY, "room"))

# Maximum number of requests per centre and day to process in a single task.
SKEW_THRESHOLD = 1_000_000
# Row count multiplier for partition sizing, because a round buffers its rows in several sorts at once.
_ROUND_WEIGHT = 3

_NEEDS_NEXT_ROUND = "open_boxes > 0 AND choice < size(centres)"
_CAN_SUPPLY = "held > 0 AND room > 0 AND rounds_left > 0"


def rank_centres_by_distance(routes: DataFrame) -> DataFrame:
    """Return each store's ``centres`` sorted by minimum ``distance`` (nulls last), then by id."""
    return (
        routes.filter("centre_id IS NOT NULL")
        .groupBy("branch_id", "centre_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("branch_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance IS NULL, distance, centre_id))).centre_id AS centres"
            )
        )
    )


@dataclass(frozen=True)
class CentreSupply:
    """The centre stock and capacity available to a set of orders.

    ``shelves`` has one row per date, centre and product, with its stock (``held``) and the centre's daily capacity
    (``room``). ``busiest_dock`` is an upper bound on the number of requests per centre and day.
    """

    shelves: DataFrame
    busiest_dock: int

    @classmethod
    def within_reach(
        cls, orders: DataFrame, centre_stock: DataFrame, centre_capacity: DataFrame
    ) -> CentreSupply:
        """Build the supply for ``orders``, which need ``load_plan_date``, ``product_id`` and the store's ``centres``.

        Both tables have a ``box_count`` per ``load_plan_date`` and ``centre_id``; stock is also keyed by ``product_id``.
        Duplicate keys resolve to the minimum value. Negative and missing values are treated as 0.
        """
        requests = orders.select(
            "load_plan_date",
            "product_id",
            F.posexplode("centres").alias("rank", "centre_id"),
        )
        stock = centre_stock.selectExpr(*_CENTRE_STOCK_KEY, "box_count AS held")
        capacity = centre_capacity.selectExpr(*_CENTRE_DAY_KEY, "box_count AS room")
        combined = union_by_name([requests, stock, capacity])
        partition_plan = PartitionPlan.of(combined, *_CENTRE_DAY_KEY)
        totals = partition_plan.aggregate(
            combined,
            _CENTRE_STOCK_KEY,
            F.count("rank").alias("asks"),
            F.expr("max(rank) + 1 AS rounds_left"),
            F.expr("bigint(min(held)) AS held"),
            F.expr("bigint(min(room)) AS room"),
        )
        # After aggregation, each window partition has only one row per product.
        centre_day_window = Window.partitionBy(*_CENTRE_DAY_KEY)
        shelves, metrics = materialize_with_metrics(
            partition_plan.deal(totals)
            .withColumns(
                {
                    "room": F.min("room").over(centre_day_window),
                    "dock_asks": F.sum("asks").over(centre_day_window),
                }
            )
            .filter("asks > 0"),
            busiest="coalesce(max(dock_asks), 0)",
        )
        return cls(shelves.drop("asks", "dock_asks"), metrics.busiest)

    def on(self, day: date) -> CentreSupply:
        return replace(
            self, shelves=self.shelves.filter(F.col("load_plan_date") == day)
        )

    def serve(self, orders: DataFrame, crowd: int = SKEW_THRESHOLD) -> DataFrame:
        """Return the ``box_count`` allocated per order and ``centre_id``, with the centre's 1-based rank as ``choice``.

        ``orders`` has ``ordered_boxes`` and ``centres`` for each date and series. Unallocated boxes are returned in a
        row with a null centre, so an order's rows sum to its ordered quantity.

        ``crowd`` is the skew threshold. While a centre may receive more requests than that for one day, they are ranked
        across tasks. After that, each round is a single shuffle by centre and day. Both strategies give the same result.
        """
        state = orders.selectExpr(
            *ORDER, "centres", "0 AS choice", "bigint(ordered_boxes) AS open_boxes"
        )
        rounds = [state]
        shelves = self.shelves
        max_requests = self.busiest_dock
        while True:
            requests = state.filter(_NEEDS_NEXT_ROUND).withColumns(
                {"centre_id": F.expr("centres[choice]"), "choice": F.expr("choice + 1")}
            )
            allocate_round = (
                _answer_across_tasks if max_requests > crowd else _answer_dock_by_dock
            )
            state, remaining = materialize_with_metrics(
                allocate_round(requests, shelves.filter(_CAN_SUPPLY)).withColumn(
                    "rounds_left", F.expr("rounds_left - 1")
                ),
                orders=f"count_if({_NEEDS_NEXT_ROUND})",
                shelves=f"count_if({_CAN_SUPPLY})",
            )
            if not (remaining.orders and remaining.shelves):
                return _build_shipments(union_by_name([*rounds, state.drop("centres")]))
            rounds.append(state)
            shelves = state.select(shelves.columns)
            max_requests = min(max_requests, remaining.orders)


def _over_clause(partition_keys: Sequence[str], order_by: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_keys)} {order_by})"


def _answer_dock_by_dock(asks: DataFrame, shelves: DataFrame) -> DataFrame:
    """Run one allocation round, partitioned by centre and day.

    Returns the union of the requests (``asks``), with their allocated ``box_count`` and remaining ``open_boxes``,
    and the supply rows (``shelves``), with their remaining stock and capacity.
    """
    quotient, remainder = prorate_with_remainder("supply", "box_count", "asked")
    remainder_order = f"ORDER BY fraction DESC, {', '.join(SERIES_KEY)}"
    df = union_by_name([asks.withColumn("box_count", F.col("open_boxes")), shelves])
    df = deal(df, df.count() * _ROUND_WEIGHT, *_CENTRE_DAY_KEY)
    columns = df.columns
    for keys, limit_col in _SUPPLY_CONSTRAINTS:
        requested = f"sum(box_count) {_over_clause(keys)}"
        supply = (
            f"least({requested}, coalesce(max({limit_col}) {_over_clause(keys)}, 0))"
        )
        gets_extra_box = f"row_number() {_over_clause(keys, remainder_order)} <= supply - sum(whole) {_over_clause(keys)}"
        df = (
            df.withColumns(
                {"asked": F.expr(f"greatest({requested}, 1)"), "supply": F.expr(supply)}
            )
            .withColumns({"whole": quotient, "fraction": remainder})
            .withColumn("box_count", F.expr(f"whole + int({gets_extra_box})"))
        )
    remaining = {
        limit_col: F.expr(
            f"{limit_col} - coalesce(sum(box_count) {_over_clause(keys)}, 0)"
        )
        for keys, limit_col in _SUPPLY_CONSTRAINTS
    }
    return df.select(columns).withColumns(
        {**remaining, "open_boxes": F.expr("open_boxes - box_count")}
    )


def _answer_across_tasks(asks: DataFrame, shelves: DataFrame) -> DataFrame:
    """Run one skew-safe allocation round, without shuffling all requests for a centre or its product to one task."""
    allocated = asks.withColumn("box_count", F.col("open_boxes"))
    for keys, limit_col in _SUPPLY_CONSTRAINTS:
        totals = (
            union_by_name([allocated, shelves])
            .groupBy(*keys)
            .agg(
                F.expr("greatest(sum(box_count), 1) AS ordered"),
                F.expr(
                    f"least(sum(box_count), coalesce(max({limit_col}), 0)) AS supply"
                ),
            )
        )
        prorated = allocate_proportionally(
            allocated.withColumnRenamed("box_count", "ordered_boxes"),
            materialize(totals),
            keys,
            SERIES_KEY,
        )
        allocated = materialize(
            prorated.drop("ordered_boxes").withColumnRenamed(
                "granted_boxes", "box_count"
            )
        )
    remaining = (
        union_by_name([allocated, shelves])
        .groupBy(*_CENTRE_STOCK_KEY)
        .agg(
            F.expr("coalesce(sum(box_count), 0) AS sent"),
            *(F.max(name).alias(name) for name in ("held", "room", "rounds_left")),
        )
        .withColumns(
            {
                "held": F.expr("held - sent"),
                "room": F.expr(f"room - sum(sent) {_over_clause(_CENTRE_DAY_KEY)}"),
            }
        )
    )
    return union_by_name(
        [
            allocated.withColumn("open_boxes", F.expr("open_boxes - box_count")),
            remaining.drop("sent"),
        ]
    )


def _build_shipments(rounds: DataFrame) -> DataFrame:
    """Return the allocations from all rounds, plus a null-centre row for boxes still open after an order's last centre."""
    allocated = "struct(centre_id, choice, box_count)"
    unallocated = f"struct(NULL AS centre_id, NULL AS choice, if({_NEEDS_NEXT_ROUND}, 0, open_boxes) AS box_count)"
    return rounds.selectExpr(
        *ORDER, f"inline(array({allocated}, {unallocated}))"
    ).filter("box_count > 0")
