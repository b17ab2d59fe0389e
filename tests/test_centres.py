import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shelfcast import Database
from shelfcast.arguments import BadArgument
from shelfcast.operators import allocation
from shelfcast.operators.centres import distribute_over_centres
from shelfcast.plans.centres import (
    distribute_shipments,
    replenish_stores,
    replenishment_table,
)
from shelfcast.queries import load_expected_sql
from shelfcast.queries.warehouse import centre_replenishment_week
from tests.support import (
    data_dir,
    connect_duckdb,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

DAY = "2020-02-06"


def distribute(spark, orders, routes, stock, capacity, **options):
    return collect_sorted_rows(
        distribute_over_centres(
            create_df(
                spark,
                "load_plan_date DATE, branch_id BIGINT, product_id BIGINT, ordered_boxes BIGINT",
                orders,
            ),
            create_df(
                spark, "branch_id BIGINT, centre_id BIGINT, distance DOUBLE", routes
            ),
            create_df(
                spark,
                "load_plan_date DATE, centre_id BIGINT, product_id BIGINT, box_count BIGINT",
                stock,
            ),
            create_df(
                spark,
                "load_plan_date DATE, centre_id BIGINT, box_count BIGINT",
                capacity,
            ),
            **options,
        )
    )


def spy_on(monkeypatch, func_name: str) -> list[tuple]:
    """Patch the named allocation function and return a list that records each round's (requests, stock) arguments."""
    calls = []
    original = getattr(allocation, func_name)
    monkeypatch.setattr(
        allocation, func_name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def cut(requests: dict, supply: int) -> dict:
    """Allocate ``supply`` across ``requests`` by the largest remainder method, using exact fractions."""
    if sum(requests.values()) <= supply:
        return requests
    shares = {
        key: Fraction(supply * boxes, sum(requests.values()))
        for key, boxes in requests.items()
    }
    rounded_up = sorted(requests, key=lambda key: (-(shares[key] % 1), key))[
        : supply - sum(map(int, shares.values()))
    ]
    return {key: int(share) + (key in rounded_up) for key, share in shares.items()}


def compute_expected_distribution(
    orders: dict, routes: dict, stock: dict, capacity: dict
) -> list[tuple]:
    """Return one day's expected (store, product, centre, choice, boxes) rows, allocating per round and centre."""
    orders, stock, capacity, rows = dict(orders), Counter(stock), Counter(capacity), []
    for choice in range(max(map(len, routes.values()))):
        requests = defaultdict(lambda: defaultdict(dict))
        for (store, product), boxes in orders.items():
            if choice < len(routes[store]):
                requests[routes[store][choice]][product][store, product] = boxes
        for centre, requests_by_product in requests.items():
            stock_allocations = {}
            for product, product_requests in requests_by_product.items():
                stock_allocations |= cut(product_requests, stock[centre, product])
            for (store, product), boxes in cut(
                stock_allocations, capacity[centre]
            ).items():
                orders[store, product] -= boxes
                stock[centre, product] -= boxes
                capacity[centre] -= boxes
                rows.append((store, product, centre, choice + 1, boxes))
    rows += [(*series, None, None, boxes) for series, boxes in orders.items()]
    return sort_rows(row for row in rows if row[-1])


@pytest.mark.parametrize(
    "crowd", [allocation.SKEW_THRESHOLD, 150], ids=["dock by dock", "a crowded hub"]
)
def test_allocation_matches_exact_fraction_reference(
    spark, many_partitions, monkeypatch, crowd
):
    rng, products = random.Random(1), range(5)
    orders = {
        (store, product): rng.choice([1, 1, 2, 3, 7])
        for store in range(40)
        for product in products
    }
    routes = {
        store: [0, *rng.sample([1, 2, 3], rng.randint(0, 2))][store % 9 == 0 :]
        for store in range(40)
    }
    stock = {
        (centre, product): rng.choice([0, 9, 31, 500])
        for centre in range(4)
        for product in products
    }
    capacity = {0: 170, 1: 25, 2: 1000}
    # Computing the shares of these two orders overflows 64-bit integers.
    orders |= {(40, 9): 2**40 + 1, (41, 9): 2**41}
    routes, stock, capacity = (
        routes | {40: [8], 41: [8]},
        stock | {(8, 9): 2**40},
        capacity | {8: 2**39 + 1},
    )

    skewed_rounds = spy_on(monkeypatch, "_answer_across_tasks")
    result = distribute(
        spark,
        [(DAY, *series, boxes) for series, boxes in orders.items()],
        [
            (store, centre, float(rank))
            for store, centre_ids in routes.items()
            for rank, centre in enumerate(centre_ids)
        ],
        [(DAY, *key, boxes) for key, boxes in stock.items()],
        [(DAY, *centre_capacity) for centre_capacity in capacity.items()],
        crowd=crowd,
    )
    assert [row[1:] for row in result] == compute_expected_distribution(
        orders, routes, stock, capacity
    )
    assert bool(skewed_rounds) == (crowd == 150)


def test_allocation_stops_once_all_orders_are_filled(spark, monkeypatch):
    rounds = spy_on(monkeypatch, "_answer_dock_by_dock")
    centres = range(8)
    result = distribute(
        spark,
        orders=[(DAY, 1, 5, 6)],
        routes=[(1, centre, float(centre)) for centre in centres],
        stock=[
            (DAY, centre, product, 4) for centre in centres for product in range(50)
        ],
        capacity=[(DAY, centre, 100) for centre in centres],
    )
    assert [row[3:] for row in result] == [(0, 1, 4), (1, 2, 2)]
    # Each round receives stock rows for the ordered product only, excluding any that are already depleted.
    assert [stock_df.count() for _, stock_df in rounds] == [8, 7]


def test_nearest_centre_prorates_stock_and_shortfall_falls_back_to_next_centre(spark):
    result = distribute(
        spark,
        orders=[(DAY, 1, 5, 6), (DAY, 2, 5, 3), (DAY, 3, 5, 2), (DAY, 1, 6, None)],
        routes=[
            (1, 10, 1.0),
            (1, 20, 9.0),
            (1, 20, 9.0),
            (2, 10, None),
            (3, None, 1.0),
        ],
        stock=[(DAY, 10, 5, 3), (DAY, 20, 5, 50)],
        capacity=[(DAY, 10, 100), (DAY, 20, 3)],
    )
    # store, centre, choice, boxes
    assert [(row[1], *row[3:]) for row in result] == [
        (1, None, None, 1),
        (1, 10, 1, 2),
        (1, 20, 2, 3),
        (2, None, None, 2),
        (2, 10, 1, 1),
        (3, None, None, 2),
    ]


def test_allocation_respects_limits_and_leaves_no_fillable_order_open(
    spark, many_partitions
):
    rng = random.Random(0)
    days = [DAY, "2020-02-07"]
    centres = range(4)
    products = range(6)
    orders = {
        (day, store, product): rng.randint(1, 9)
        for day in days
        for store in range(30)
        for product in products
    }
    routes = {store: rng.sample(centres, rng.randint(0, 3)) for store in range(30)}
    stock = Counter(
        {key: rng.randint(0, 70) for key in itertools.product(days, centres, products)}
    )
    capacity = Counter(
        {(day, centre): rng.choice([90, 400]) for day in days for centre in centres[1:]}
    )
    result = distribute(
        spark,
        [(*key, boxes) for key, boxes in orders.items()],
        [
            (store, centre, float(rank))
            for store, centre_ids in routes.items()
            for rank, centre in enumerate(centre_ids)
        ],
        [(*key, boxes) for key, boxes in stock.items()],
        [(*key, boxes) for key, boxes in capacity.items()],
    )

    for day, store, product, centre, choice, boxes in result:
        assert boxes > 0
        orders[day, store, product] -= boxes
        if centre is not None:
            assert routes[store][choice - 1] == centre
            stock[day, centre, product] -= boxes
            capacity[day, centre] -= boxes
    assert (
        set(orders.values()) == {0}
        and min(stock.values()) == 0
        and min(capacity.values()) == 0
    )
    for day, store, product, *_ in (row for row in result if row[3] is None):
        assert not any(
            stock[day, centre, product] and capacity[day, centre]
            for centre in routes[store]
        )


def test_distribute_shipments_overwrites_requested_dates_and_quarantines_unshippable_orders(
    spark, database_with
):
    next_day = "2020-02-07"
    database = database_with(
        stored_load_plan=[
            (DAY, 1, 5, 4),
            (DAY, 1, 5, 1),
            (DAY, 1, 6, 2),
            (DAY, 77, 5, 3),
            (next_day, 1, 5, 2),
        ],
        branch=[(1, None)],
        product=[(5, None, 1), (6, None, None)],
        box_type=[(1, 10)],
        centre=[(10, None)],
        centre_route=[(1, 10, 8), (1, 99, 1)],
        centre_stock=[
            (DAY, 10, 5, 3),
            (DAY, 10, 5, 50),
            (DAY, 99, 5, 50),
            (next_day, 10, 5, 9),
        ],
        centre_capacity=[(DAY, 10, 100), (DAY, 10, None), (DAY, 99, 100)],
    )
    first_day_rows = [(DAY, 1, 5, None, None, 2, 20), (DAY, 1, 5, 10, 1, 3, 30)]
    assert collect_sorted_rows(distribute_shipments(database).read()) == [
        *first_day_rows,
        (next_day, 1, 5, None, None, 2, 20),
    ]
    rerun = distribute_shipments(
        database_with(centre_capacity=[(next_day, 10, 5)]), dates=[next_day]
    )
    assert collect_sorted_rows(rerun.read()) == [
        *first_day_rows,
        (next_day, 1, 5, 10, 1, 2, 20),
    ]
    quarantined_df = spark.read.parquet(database.path_of("quarantine/centre_orders"))
    assert collect_sorted_rows(quarantined_df) == [
        (1, 6, 2, "no_usable_box", DAY),
        (77, 5, 3, "unknown_store", DAY),
    ]


def test_distribution_reconciles_with_stored_orders_and_respects_limits(spark):
    database = Database.trial(spark, data_dir("sf0.01"))
    conn = connect_duckdb(data_dir("sf0.01"))
    conn.register("result", distribute_shipments(database).read().toArrow())
    conn.register(
        "refused",
        spark.read.parquet(database.path_of("quarantine/centre_orders")).toArrow(),
    )
    conn.execute("CREATE VIEW sent AS FROM result WHERE centre_id IS NOT NULL")
    violation_queries = [
        f"""FROM ({load_expected_sql("ordered_boxes")})
            EXCEPT SELECT load_plan_date, branch_id, product_id, sum(box_count) FROM result GROUP BY ALL
            EXCEPT SELECT load_plan_date, branch_id, product_id, ordered_boxes FROM refused""",
        "FROM sent ANTI JOIN centre_route USING (branch_id, centre_id)",
        """FROM (SELECT load_plan_date AS stock_date, centre_id, product_id, sum(box_count) AS boxes
                 FROM sent GROUP BY ALL)
           JOIN centre_stock USING (stock_date, centre_id, product_id) WHERE boxes > on_hand_boxes""",
        """FROM (SELECT load_plan_date AS capacity_date, centre_id, sum(box_count) AS boxes FROM sent GROUP BY ALL)
           JOIN centre_capacity USING (capacity_date, centre_id) WHERE boxes > limit_boxes""",
    ]
    assert [conn.sql(sql).fetchall() for sql in violation_queries] == [[]] * 4
    assert conn.sql("FROM sent WHERE choice > 1").fetchall()


def test_unmet_demand_is_not_backordered_and_surplus_stock_carries_over(
    spark, database_with
):
    days = [DAY, "2020-02-07", "2020-02-08"]
    database = database_with(
        stored_sales_plan=[
            (day, None, 1, 5, units)
            for day, units in zip(days, (45, 12, 8), strict=True)
        ]
        + [(DAY, None, 2, 5, 7), (days[1], None, 2, 5, -3), (days[2], None, 1, 6, 4)],
        remain=[("2020-02-04", 1, 5, 9)],
        sale=[("2020-02-05", None, 1, 5, 4)],
        product=[(5, None, 1), (6, None, None)],
        box_type=[(1, 10)],
        centre=[(10, None), (20, None), (30, None)],
        centre_route=[(1, 10, 8), (1, 20, 90), (1, 30, None), (2, 99, 1)],
        centre_stock=[
            (DAY, 10, 5, 2),
            (DAY, 20, 5, 50),
            (DAY, 30, 5, 50),
            (days[1], 10, 5, 50),
            (days[1], 20, 5, 50),
        ],
        centre_capacity=[
            (day, centre, 1 if centre == 20 else 99)
            for day in days
            for centre in (10, 20, 30)
        ],
    )
    outcome = replenish_stores(database, first_day=DAY, day_count=3)
    # date, store, centre, demand, opening stock, boxes ordered, boxes shipped
    assert [
        (*row[:2], *row[3:])
        for row in collect_sorted_rows(replenishment_table(database).read())
    ] == [
        (DAY, 1, 10, 45, 5, 4, 2),
        (DAY, 1, 20, 45, 5, 4, 1),
        (DAY, 2, None, 7, 0, 1, 0),
        (days[1], 1, 10, 12, 0, 2, 2),
        (days[1], 1, 20, 12, 0, 2, 0),
        (days[1], 2, None, 0, 0, 0, 0),
        (days[2], 1, 10, 8, 8, 0, 0),
        (days[2], 1, 20, 8, 8, 0, 0),
        (days[2], 2, None, 0, 0, 0, 0),
    ]
    assert (outcome.rows_written, outcome.series_set_aside) == (9, 1)
    assert outcome.uncovered_units == dict(zip(days, (10 + 7, 0, 0), strict=True))
    quarantined_df = spark.read.parquet(
        database.path_of("quarantine/centre_replenishment")
    )
    assert collect_sorted_rows(quarantined_df.filter("demand > 0")) == [
        (1, 6, 4, days[2])
    ]
    with pytest.raises(BadArgument):
        replenish_stores(database, first_day="6.2.2020")


def test_replenishment_without_sales_plan_writes_no_rows(database_with):
    table_names = "stored_sales_plan remain sale product box_type centre centre_route centre_stock centre_capacity"
    outcome = replenish_stores(
        database_with(**dict.fromkeys(table_names.split(), [])),
        first_day=DAY,
        day_count=1,
    )
    assert (outcome.rows_written, outcome.uncovered_units) == (0, {DAY: 0})


@pytest.mark.parametrize("given", ["typical", "awkward"])
def test_weekly_replenishment_bases_orders_on_prior_shipments_and_uses_available_supply(
    spark, awkward_dir, given
):
    folder = awkward_dir if given == "awkward" else data_dir("sf0.01")
    conn = connect_duckdb(folder)
    conn.register("result", centre_replenishment_week(spark, folder).toArrow())
    for name in ("planned_week", "ranked_routes", "centre_shelves", "centre_docks"):
        conn.execute(f"CREATE TABLE {name} AS {load_expected_sql(name)}")
    conn.execute("""
        CREATE TABLE days AS
        SELECT load_plan_date, branch_id, product_id, demand, opening_stock, ordered_boxes, sum(box_count) AS shipped
        FROM result GROUP BY ALL;
        CREATE TABLE loads AS
        SELECT *, coalesce(held, 0) - sum(box_count) OVER (PARTITION BY load_plan_date, centre_id, product_id) AS kept,
               coalesce(room, 0) - sum(box_count) OVER (PARTITION BY load_plan_date, centre_id) AS spare,
               sum(box_count) OVER (PARTITION BY load_plan_date, branch_id, product_id ORDER BY distance) AS this_near
        FROM result JOIN ranked_routes USING (branch_id, centre_id)
        LEFT JOIN centre_shelves USING (load_plan_date, centre_id, product_id)
        LEFT JOIN centre_docks USING (load_plan_date, centre_id)
    """)
    keys_sql = "SELECT sale_plan_date, branch_id, product_id, centre_id FROM planned_week NATURAL LEFT JOIN ranked_routes"
    assert sort_rows(
        row[:4] for row in conn.sql("FROM result").fetchall()
    ) == sort_rows(conn.sql(keys_sql).fetchall())
    violation_queries = [
        """FROM days NATURAL JOIN (SELECT * RENAME sale_plan_date AS load_plan_date FROM planned_week)
           QUALIFY demand <> greatest(planned, 0)
                OR ordered_boxes <> (greatest(demand - opening_stock, 0) + count_of_units - 1) // count_of_units
                OR opening_stock <> lag(greatest(opening_stock + shipped * count_of_units - demand, 0), 1, stock)
                                    OVER (PARTITION BY branch_id, product_id ORDER BY load_plan_date)""",
        "FROM days WHERE shipped > ordered_boxes",
        "FROM result WHERE box_count < 0 OR centre_id IS NULL AND box_count > 0",
        "FROM loads WHERE kept < 0 OR spare < 0",
        "FROM loads WHERE kept > 0 AND spare > 0 AND this_near < ordered_boxes",
    ]
    assert [conn.sql(sql).fetchall() for sql in violation_queries] == [[]] * 5
    assert conn.sql("FROM loads WHERE choice > 1 AND box_count > 0").fetchall()
    assert conn.sql(
        "FROM days WHERE shipped BETWEEN 1 AND ordered_boxes - 1"
    ).fetchall()
