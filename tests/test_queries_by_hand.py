"""Test queries on small inputs against hand-computed results.

The plan week starts on Thursday 6 February 2020. Dates are written as MM-DD, with December
in 2019 and all other months in 2020.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries import all_queries
from tests.support import append_parquet_files, assert_same_rows, collect_sorted_rows

WEEK = [f"02-{day:02}" for day in range(6, 13)]
# The box size is 10 for products 1 and 2, and 4 for product 3. Product 9 has box size 0, so it cannot be shipped.
DIMENSIONS = {
    "box_type": [(1, 10), (2, 4), (3, 0), (4, 10), (5, None)],
    "product": [(1, "Milk", 1), (2, "Tea", 1), (3, "Jam", 2), (9, "Ice", 3)],
    "branch": [(1, "Twin"), (2, "Twin")],
}


def counts(branch_id: int, product_id: int, spec: str) -> list[tuple]:
    """Parse space-separated "day:count" entries into daily table rows, with "?" as a null count."""
    entries = (entry.split(":") for entry in spec.split())
    return [
        (day, branch_id, product_id, None if count == "?" else int(count))
        for day, count in entries
    ]


def units(
    branch_id: int, product_id: int, spec: str, dw: int | None = None
) -> list[tuple]:
    """Parse entries as `counts` does, for tables that also have a day-of-week (`dw`) column."""
    return [(day, dw, *rest) for day, *rest in counts(branch_id, product_id, spec)]


CASES = {
    "table_scan": dict(
        stored_sales_plan=units(1, 1, "02-06:? 02-06:?", dw=9),
        stored_load_plan=counts(7, 8, "02-07:-1"),
        expected=[("stored_sales_plan", "02-06", 9, 1, 1, None)] * 2
        + [("stored_load_plan", "02-07", None, 7, 8, -1)],
    ),
    # Store 5's peers have forecasts of 2, 4, 9 and 20. Store 6 has an old sale row and store 7 has no boxes
    # in the plan week, so neither is a new series.
    "new_series_forecast": dict(
        sale=units(1, 1, "01-02:2 01-09:3 01-16:0 01-01:99", 4)
        + units(2, 1, "01-30:4", 4)
        + units(3, 1, "01-31:9", 4)
        + units(4, 1, "01-30:20", 4)
        + units(5, 1, "02-06:50", 4)
        + units(6, 1, "12-01:?", 4),
        stored_load_plan=counts(5, 1, "02-12:1")
        + counts(6, 1, "02-06:1")
        + counts(7, 1, "02-06:0 02-13:1"),
        expected=[("02-06", 4, 5, 1, 4, 4)]
        + [(day, dw, 5, 1, 0, 0) for day, dw in zip(WEEK[1:], (5, 6, 7, 1, 2, 3))],
    ),
    "forecast_accuracy": dict(
        sale=units(1, 1, "02-01:3 02-01:5 02-02:-2 02-03:? 02-04:9")
        + units(1, 2, "02-01:0"),
        stored_sales_plan=units(1, 1, "02-01:6 02-02:1 02-03:7")
        + units(1, 2, "02-01:4"),
        expected=[
            ("series", 1, 1, 2, 6, 7, 5, 0.5, 0.1),
            ("series", 1, 2, 1, 0, 4, 4, None, None),
            ("product", None, 1, 2, 6, 7, 5, 0.5, 0.1),
            ("product", None, 2, 1, 0, 4, 4, None, None),
            ("branch", 1, None, 3, 6, 11, 9, 0.9, 0.5),
            ("chain", None, None, 3, 6, 11, 9, 0.9, 0.5),
        ],
    ),
    # Only 6 February is 56 days after the first sale. Product 1's three forecasts are 4, 7 and 15.
    "history_window_backtest": dict(
        sale=units(1, 1, "12-12:31 01-02:11 01-23:4 01-30:0 02-06:8", 4)
        + units(1, 2, "02-07:5 02-08:?", 5),
        expected=[(1, 14, 1, 4, False), (1, 35, 1, 1, True), (1, 56, 1, 7, False)]
        + [(2, 14, 1, 5, True), (2, 35, 1, 5, False), (2, 56, 1, 5, False)],
    ),
    "plan_revision_diff": dict(
        sale=units(1, 1, "01-02:5 01-30:6", 4) + units(1, 2, "01-01:5", 3),
        stored_sales_plan=units(
            1, 1, "02-06:2 02-06:3 02-07:4 02-08:? 02-09:0 02-10:0 02-11:0 02-12:0"
        )
        + units(1, 2, "02-12:7 02-13:7"),
        expected=[
            ("02-07", 1, 1, 4, 0, -4, "changed"),
            ("02-08", 1, 1, None, 0, 0, "added"),
            ("02-12", 1, 2, 7, None, -7, "removed"),
        ],
    ),
    "plan_coverage_gaps": dict(
        sale=units(1, 1, "02-04:1 02-05:0 02-06:1")
        + units(1, 2, "01-02:1")
        + units(1, 3, "01-01:1 01-20:-1"),
        stored_sales_plan=units(1, 1, "02-06:0 02-06:0 02-07:? 02-08:3 02-13:3"),
        expected=[(1, 1, "02-04", 5, "02-07"), (1, 2, "01-02", 7, "02-06")],
    ),
    # Demand in the three scenarios is 4 + 1, 14 + 1 and 25 + 1, against a stock of 8 - 3.
    "load_plan_scenarios": dict(
        sale=units(1, 1, "01-16:4 01-23:25 01-30:0", 4)
        + units(1, 1, "02-01:1", 6)
        + units(1, 1, "02-04:50 02-05:3", 3)
        + units(1, 9, "01-30:5", 4),
        remain=counts(1, 1, "02-04:8 02-04:90"),
        expected=[(1, 1, 5, 0, 1, 3)],
    ),
    "rolling_load_schedule": dict(
        stored_sales_plan=units(
            1, 1, "02-06:4 02-07:5 02-07:4 02-08:-3 02-09:20 02-10:? 02-12:1"
        )
        + units(1, 9, "02-06:4"),
        remain=counts(1, 1, "02-04:5"),
        sale=units(1, 1, "02-05:2"),
        expected=[
            ("02-06", 1, 1, 3, 4, 1, 9),
            ("02-07", 1, 1, 9, 9, 0, 0),
            ("02-08", 1, 1, 0, 0, 0, 0),
            ("02-09", 1, 1, 0, 20, 2, 0),
            ("02-10", 1, 1, 0, 0, 0, 0),
            ("02-11", 1, 1, 0, 0, 0, 0),
            ("02-12", 1, 1, 0, 1, 1, 9),
        ],
    ),
    # Product 1's running balances are 0, -2, -5 and then 5.
    "stock_run_out": dict(
        stored_sales_plan=units(1, 1, "02-06:5 02-07:2 02-08:3")
        + units(1, 2, "02-12:?"),
        stored_load_plan=counts(1, 1, "02-05:9 02-08:-1 02-09:1"),
        remain=counts(1, 1, "02-05:5"),
        sale=[],
        expected=[(1, 1, 5, "02-07", -5, 5), (1, 2, 0, None, 0, 0)],
    ),
    # A plan of 8 with a margin of 25% fills one box exactly; with 50% it needs two.
    "ordering_rule_backtest": dict(
        stored_sales_plan=units(1, 1, "02-10:8 02-12:1"),
        sale=units(1, 1, "01-22:9 01-23:1 02-10:6 02-11:7 02-12:-4"),
        expected=[
            (1, 1, 0, 2, 4, 2, 14, 10),
            (1, 1, 25, 2, 4, 2, 14, 10),
            (1, 1, 50, 2, 1, 1, 28, 7),
        ],
    ),
    "planning_sheet": dict(
        sale=units(1, 1, "02-06:5 02-06:-2") + units(2, 1, "02-06:?"),
        remain=counts(1, 1, "02-06:7 02-06:4"),
        stored_sales_plan=units(1, 1, "02-06:6"),
        stored_load_plan=counts(1, 1, "02-06:1 02-06:1") + counts(77, 9, "02-07:3"),
        expected=[
            ("02-06", 1, 1, "Twin", "Milk", 3, 6, 4, 2, 20),
            ("02-06", 2, 1, "Twin", "Milk", None, None, None, None, None),
            ("02-07", 77, 9, None, "Ice", None, None, None, 3, None),
        ],
    ),
    "weekday_profile": dict(
        sale=units(1, 1, "02-01:-1 02-01:-2", 1)
        + units(1, 1, "02-01:4 02-01:5 02-01:0", 3)
        + units(1, 1, "02-01:4", 7)
        + units(1, 2, "02-01:9", 8),
        expected=[(1, 1, -1, None, 4, None, None, None, 4, 3)],
    ),
    "weekly_sales_trend": dict(
        sale=units(1, 1, "01-02:3 01-08:5 01-09:12 01-23:-4 01-30:?"),
        expected=[
            (1, 1, "01-02", 8, None, None, 8.0),
            (1, 1, "01-09", 12, 8, 0.5, 10.0),
            (1, 1, "01-16", 0, 12, -1.0, 20 / 3),
            (1, 1, "01-23", -4, 0, None, 4.0),
            (1, 1, "01-30", 0, -4, None, 2.0),
        ],
    ),
    "top_products_per_branch": dict(
        sale=[
            row for product_id in range(1, 7) for row in units(1, product_id, "01-22:2")
        ]
        + units(1, 6, "01-23:1 01-29:2 02-06:1")
        + units(1, 1, "01-23:4 01-24:-4"),
        expected=[
            ("01-16", 1, product_id, product_id, 2, None) for product_id in range(1, 6)
        ]
        + [("01-23", 1, 1, 6, 3, 6), ("02-06", 1, 1, 6, 1, None)],
    ),
    # 15 is exactly five deviations from product 1's median, and product 2 has only four usable rows.
    "sales_outliers": dict(
        sale=units(
            1, 1, "01-02:10 01-02:10 01-09:10 01-16:10 01-23:15 01-30:16 01-30:16"
        )
        + units(1, 2, "01-02:1 01-09:1 01-16:1 01-23:0 01-30:99")
        + units(1, 3, "01-02:1 01-09:2 01-16:3 01-23:4 01-30:7 02-06:50"),
        expected=[("01-30", 1, 1, 16, 10.0, 0.0)] * 2 + [("02-06", 1, 3, 50, 3.5, 2.0)],
    ),
    "special_day_index": dict(
        sale=units(1, 1, "01-02:0 01-09:2 01-09:3 01-16:4 01-17:9 01-23:?")
        + units(2, 1, "01-02:3 01-30:0"),
        expected=[
            (1, "01-02", 2, 3, 4, 0.75),
            (1, "01-09", 1, 5, 2, 2.5),
            (1, "01-16", 1, 4, 2, 2.0),
            (1, "01-30", 1, 0, 3, 0.0),
        ],
    ),
    # The cumulative sales shares before products 2 and 3 are exactly 80% and 95%.
    "abc_xyz_classes": dict(
        sale=units(1, 1, "02-01:20 02-02:60 02-03:?")
        + units(1, 2, "02-01:0 02-02:15")
        + units(1, 3, "02-01:10 02-02:-5")
        + units(1, 9, "02-01:-3"),
        expected=[
            (1, 1, 80, 1, "A", 0.5, "X"),
            (1, 2, 15, 2, "B", 1.0, "Y"),
            (1, 3, 5, 3, "C", 3.0, "Z"),
        ],
    ),
    "daily_opening_stock": dict(
        remain=counts(1, 1, "02-01:5 02-01:9 02-04:-1") + counts(1, 2, "02-05:?"),
        sale=units(1, 1, "02-01:4 02-02:8 02-03:-4"),
        expected=[
            ("02-02", 1, 1, "02-01", 5, False),
            ("02-03", 1, 1, "02-01", 0, True),
            ("02-04", 1, 1, "02-01", 1, True),
            ("02-05", 1, 1, "02-04", 0, False),
            ("02-06", 1, 1, "02-04", 0, True),
        ],
    ),
    "snapshot_gaps": dict(
        remain=counts(1, 1, "02-01:5 02-02:? 02-04:0 02-05:1")
        + counts(1, 2, "02-06:?"),
        sale=units(1, 1, "02-01:9 02-02:3 02-03:-1 02-04:9"),
        expected=[
            (1, 1, "02-02", "02-03", 2, False, 2),
            (1, 1, "02-06", "02-06", 1, True, 0),
        ],
    ),
    "stock_reconciliation": dict(
        remain=counts(1, 1, "02-01:-2 02-04:3 02-04:8 02-05:2")
        + counts(1, 9, "02-01:1 02-02:7"),
        sale=units(1, 1, "02-01:9 02-02:5 02-04:-1 02-05:1"),
        stored_load_plan=counts(1, 1, "02-01:7 02-03:-1 02-04:1"),
        expected=[(1, 1, "02-01", "02-04", -2, 3, 10, 4, -1)],
    ),
    "stockout_spells": dict(
        remain=counts(1, 1, "02-01:0 02-02:5 02-02:-1 02-03:? 02-04:0 02-07:2 02-08:0"),
        expected=[
            (1, 1, "02-01", "02-02", 2, "02-07"),
            (1, 1, "02-04", "02-04", 1, "02-07"),
            (1, 1, "02-08", "02-08", 1, None),
        ],
    ),
    # Sales on in-stock Thursdays are 9 and 0, so the baseline is 4. There is no in-stock Friday.
    "lost_sales": dict(
        remain=counts(1, 1, "01-02:5 01-09:5 01-16:0 01-16:3 01-23:-1 01-24:0 01-30:?"),
        sale=units(1, 1, "01-02:9 01-16:1 01-23:6 01-30:99"),
        expected=[(1, 1, 5, 3, 3, 0.4)],
    ),
    "dead_stock": dict(
        remain=counts(1, 1, "02-01:7 02-01:5 02-06:0")
        + counts(1, 2, "02-01:5")
        + counts(1, 3, "01-01:2")
        + counts(1, 9, "01-01:4 01-02:0"),
        sale=units(1, 1, "01-22:1 02-01:-1 02-06:5") + units(1, 2, "01-23:1"),
        stored_load_plan=counts(1, 1, "02-05:9 02-06:1 02-19:2 02-19:-1"),
        expected=[
            (1, 1, "02-01", 5, "01-22", 15, 3),
            (1, 3, "01-01", 2, None, None, 0),
        ],
    ),
    "stock_age": dict(
        remain=counts(1, 1, "02-05:25 02-05:40 02-06:?")
        + counts(1, 3, "02-05:7")
        + counts(1, 9, "02-05:7"),
        stored_load_plan=counts(
            1, 1, "02-01:5 02-02:1 02-04:-1 02-05:1 02-05:1 02-06:9"
        )
        + counts(1, 3, "02-04:1"),
        expected=[
            (1, 1, "02-05", 0, 20),
            (1, 1, "02-02", 3, 5),
            (1, 3, "02-04", 1, 4),
            (1, 3, None, None, 3),
        ],
    ),
    "picking_totals": dict(
        stored_load_plan=counts(1, 1, "02-06:1 02-06:1 02-06:-5 02-07:0")
        + counts(1, 2, "02-06:3")
        + counts(77, 3, "02-06:1")
        + counts(2, 9, "02-06:4"),
        expected=[
            ("02-06", "product", 1, 1, 2, 20, 1),
            ("02-06", "product", 1, 2, 3, 30, 1),
            ("02-06", "product", 2, 3, 1, 4, 1),
            ("02-06", "box_type", 1, None, 5, 50, 1),
            ("02-06", "box_type", 2, None, 1, 4, 1),
            ("02-06", "day", None, None, 6, 54, 2),
        ],
    ),
    "box_size_comparison": dict(
        stored_sales_plan=units(1, 1, "02-06:12 02-06:-1 02-07:4 02-08:-3")
        + units(1, 9, "02-06:8")
        + units(1, 77, "02-06:8"),
        expected=[
            (1, 4, 15, 4, 1, False),
            (1, 10, 15, 3, 15, True),
            (9, 4, 8, 2, 0, False),
            (9, 10, 8, 1, 2, False),
        ],
    ),
    # On 7 February the unrounded pro rata shares of 8 boxes are 1.6, 2.4 and 4.
    "short_supply_allocation": dict(
        stored_load_plan=counts(1, 1, "02-06:1 02-07:1 02-07:1")
        + counts(2, 1, "02-06:1 02-07:3 02-07:-3")
        + counts(3, 1, "02-06:0 02-07:5"),
        expected=[("02-06", 1, 1, 1, 1), ("02-06", 2, 1, 1, 0)]
        + [("02-07", 1, 1, 2, 2), ("02-07", 2, 1, 3, 2), ("02-07", 3, 1, 5, 4)],
    ),
    # Stores 1 and 2 each have a surplus of 2 boxes. Store 3 needs 2 and store 4 needs 3, so store 4 takes priority.
    "surplus_transfers": dict(
        stored_sales_plan=units(1, 1, "02-06:1 02-09:99")
        + units(2, 1, "02-08:-15")
        + units(3, 1, "02-07:11")
        + units(4, 1, "02-06:30"),
        remain=counts(1, 1, "02-04:40") + counts(2, 1, "02-05:20"),
        sale=units(1, 1, "02-05:10"),
        expected=[(1, 1, 4, 2), (1, 2, 4, 1), (1, 2, 3, 1)],
    ),
    # Product 1's forecast errors are 20 on a Thursday and then -10 on a Friday, giving a level of 11.5
    # and seasonal effects of 5 and -2.5.
    "seasonal_smoothing_forecast": dict(
        sale=units(1, 1, "01-01:? 01-02:10 01-09:25 01-09:5 01-10:3 02-06:99")
        + units(1, 2, "01-02:-1"),
        expected=[
            (day, 1, 1, forecast)
            for day, forecast in zip(WEEK, [16.5, 9.0] + [11.5] * 5)
        ]
        + [(day, 1, 2, 0.0) for day in WEEK],
    ),
    # Product 2 has sales on exactly half of its days, and product 3 on more than half.
    "slow_mover_forecast": dict(
        sale=units(1, 1, "01-20:? 01-22:4 01-25:2 01-25:-2 02-04:14 02-06:9")
        + units(1, 2, "02-02:1 02-03:1")
        + units(1, 3, "02-03:1 02-04:1"),
        expected=[(1, 1, 2, 5.0, 4.0, 1.25), (1, 2, 2, 1.0, 1.0, 1.0)],
    ),
    "learned_series_trend": dict(
        sale=units(1, 1, "01-01:99 02-03:4 02-03:2 02-04:0 02-05:0")
        + units(1, 2, "01-02:5 01-20:5 02-05:5")
        + units(1, 3, "02-03:1 02-04:2 02-05:?"),
        expected=[(1, 1, 3, -3.0, -4.0, 0.75), (1, 2, 3, 0.0, 5.0, None)],
    ),
    # Store 1 is equidistant from centres 5 and 6, and centre 7 is not in the centre table.
    # Store 2's only route has a null distance.
    "centre_purchase_plan": dict(
        stored_load_plan=counts(1, 1, "02-06:1 02-06:1 02-07:4 02-07:-1 02-13:9")
        + counts(2, 3, "02-12:2")
        + counts(1, 9, "02-06:1"),
        centre=[(5, None), (6, None)],
        centre_route=[(1, 6, 10), (1, 5, 10), (1, 5, 80), (1, 7, 0), (2, 5, None)],
        centre_stock=counts(5, 1, "02-01:50 02-05:3 02-05:8 02-06:? 02-07:99"),
        expected=[
            ("02-06", 5, 1, 3, 2, 0, 0, 1),
            ("02-07", 5, 1, 1, 4, 3, 30, 0),
            ("02-12", None, 3, 0, 2, 2, 8, 0),
        ]
        + [(day, 5, 1, 0, 0, 0, 0, 0) for day in WEEK[2:]]
        + [(day, None, 3, 0, 0, 0, 0, 0) for day in WEEK[:-1]],
    ),
    # Product 1 is capped at the 5 boxes in stock, split as 3 and 2. Product 3's 2 boxes bring the total to 7,
    # which is capped at the centre's capacity of 4, split as 2, 1 and 1.
    "centre_distribution": dict(
        stored_load_plan=counts(1, 1, "02-06:1 02-06:2")
        + counts(2, 1, "02-06:3")
        + counts(1, 3, "02-06:2")
        + counts(7, 1, "02-06:5"),
        centre=[(5, None), (6, None)],
        centre_route=[(1, 6, 10), (1, 5, 10), (2, 5, 3), (2, 6, None)],
        centre_stock=counts(5, 1, "02-06:5 02-06:9")
        + counts(5, 3, "02-06:9")
        + counts(6, 1, "02-06:9"),
        centre_capacity=[("02-06", 5, 4), ("02-06", 6, 99)],
        expected=[
            ("02-06", 1, 1, 5, 2, 20),
            ("02-06", 1, 1, 6, 1, 10),
            ("02-06", 1, 3, 5, 1, 4),
            ("02-06", 1, 3, None, 1, 4),
            ("02-06", 2, 1, 5, 1, 10),
            ("02-06", 2, 1, None, 2, 20),
        ],
    ),
    # Centre 6's only route has a null distance. 1 and 10 February have no stock count for the previous day,
    # and product 9 cannot be shipped.
    "stockout_causes": dict(
        remain=counts(
            1,
            1,
            "02-01:-2 02-02:0 02-03:0 02-03:6 02-04:3 02-05:0 02-06:0 02-07:0 02-08:0 02-09:? 02-10:0",
        )
        + counts(7, 1, "02-01:4 02-02:0")
        + counts(1, 9, "02-01:4 02-02:0"),
        sale=units(1, 1, "02-05:11 02-05:11 02-07:10 02-08:10")
        + units(7, 1, "02-02:4"),
        stored_sales_plan=units(1, 1, "02-06:? 02-07:11 02-08:5 02-08:5"),
        stored_load_plan=counts(
            1, 1, "02-02:1 02-03:1 02-05:1 02-05:1 02-06:-1 02-07:1 02-08:1"
        )
        + counts(7, 1, "02-02:1"),
        centre=[(5, None), (6, None)],
        centre_route=[(1, 5, 10), (1, 5, 12), (1, 6, None)],
        centre_stock=counts(5, 1, "02-02:0 02-02:7 02-03:1") + counts(6, 1, "02-02:9"),
        expected=[
            ("02-02", 1, 1, 0, 10, None, 0, "centre_empty"),
            ("02-03", 1, 1, 0, 10, None, 0, "not_delivered"),
            ("02-05", 1, 1, 3, 20, None, 22, "stock_loss"),
            ("02-06", 1, 1, 0, 0, None, 0, "no_plan"),
            ("02-07", 1, 1, 0, 10, 11, 10, "under_ordered"),
            ("02-08", 1, 1, 0, 10, 10, 10, "under_forecast"),
            ("02-02", 7, 1, 4, 10, None, 4, "centre_empty"),
        ],
    ),
    # The late till line merges with the stored sales into one Thursday row of 30. The stock message
    # overrides the stored count, and 2 units are sold after it.
    "stream_feeds_to_shipment": dict(
        sale=units(1, 1, "01-01:99 01-02:11", 4)
        + units(1, 1, "01-30:10 01-30:10")
        + units(1, 9, "01-30:5", 4),
        remain=counts(1, 1, "02-04:1 02-06:500"),
        till_line=[
            (1, 1, 1, 1, 10, "01-30 10:00", "02-05 10:00"),
            (3, 3, 1, 1, None, "02-09 10:00", "02-09 10:00"),
        ]
        + [(2, 2, 1, 1, 2, "02-05 10:00", "02-05 10:00")] * 2,
        stock_message=[
            (1, 1, 1, "20200204", 11, None, "02-05 08:00"),
            (2, 1, 1, "2020-2-5", 70, None, "02-05 23:00"),
        ],
        expected=[("02-06", 1, 1, 20, 9, 2)],
    ),
}


def expand_dates(rows: list[tuple]) -> list[tuple]:
    def add_year(value):
        is_short_date = isinstance(value, str) and re.match(r"\d\d-\d\d", value)
        return (
            f"{2019 if value.startswith('12') else 2020}-{value}"
            if is_short_date
            else value
        )

    return [tuple(map(add_year, row)) for row in rows]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since each uses only one core on tables this small."""

    def run_query(name: str, input_dir) -> list[tuple]:
        tables = {
            table: expand_dates(rows)
            for table, rows in CASES[name].items()
            if table != "expected"
        }
        return collect_sorted_rows(
            all_queries()[name](
                spark.newSession(),
                append_parquet_files(input_dir, **DIMENSIONS, **tables),
            )
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), expand_dates(CASES[name]["expected"]))
