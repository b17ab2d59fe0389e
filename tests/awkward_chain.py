"""Synthetic test data for a small retail chain, with a high rate of dirty values and edge cases.

Values are drawn from short lists so that ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

INT_MAX = 2**31 - 1
FIRST_DAY = date(2020, 2, 6)

BRANCH_IDS = [-4, 0, 2, 3, 5, 2**62]
PRODUCT_IDS = [-1, 0, 2, 6, 7, 8, 9, 10, 11, 2**40]
UNKNOWN_BRANCH, UNKNOWN_PRODUCT = 77, 99

# Synthetic names that stress string handling; the last two differ only in Unicode normalization form.
EDGE_CASE_NAMES = [
    None,
    "",
    " Milk ",
    "milk",
    'say "a,b"',
    "two\r\nlines\n",
    "back\\slash\\",
    "#1",
    "Caf\xe9",
    "Cafe\u0301",
]
# Synthetic date strings that must be rejected.
INVALID_DATE_STRINGS = [
    None,
    "",
    "2020-2-13",
    "13.02.2020",
    "20200230",
    "2020-0213",
    "20200213\n",
    "\t20200213",
    "00000101",
    "２０２００２１３",
]


def _random_daily_rows(
    rng: random.Random, min_offset: int, max_offset: int, counts: list, with_dw: bool
) -> list[tuple]:
    rows = []
    for branch in [*BRANCH_IDS, UNKNOWN_BRANCH]:
        for product in [*PRODUCT_IDS, UNKNOWN_PRODUCT]:
            density = rng.choice([0, 0.05, 0.4, 0.95, 0.95])
            start = rng.choice(
                [min_offset, min_offset, rng.randint(min_offset, max_offset), 0]
            )
            end = rng.choice([max_offset, max_offset, -20])
            typical_counts = rng.sample(counts, rng.choice([1, 3, 6]))
            for offset in range(start, end + 1):
                day = FIRST_DAY + timedelta(offset)
                for _ in range(
                    rng.choice([1, 1, 1, 2, 3]) if rng.random() < density else 0
                ):
                    count = rng.choice(
                        [INT_MAX, -INT_MAX - 1]
                        if rng.random() < 0.004
                        else typical_counts
                    )
                    dw = (
                        day.isoweekday()
                        if rng.random() < 0.9
                        else rng.choice([None, 0, 3, 8])
                    )
                    rows.append(
                        (day, dw, branch, product, count)
                        if with_dw
                        else (day, branch, product, count)
                    )
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random, min_offset: int, max_offset: int) -> datetime:
    half_hours = rng.choice([0, 1, 2, 5, 6, 7, 20, 21, 22, 46, 47])
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 700_000, 601_000_000]))
    return (
        datetime(2020, 2, 6)
        + timedelta(days=rng.randint(min_offset, max_offset), minutes=30 * half_hours)
        + jitter
    )


def _random_date_string(
    rng: random.Random, min_offset: int, max_offset: int
) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(INVALID_DATE_STRINGS)
    return (FIRST_DAY + timedelta(rng.randint(min_offset, max_offset))).strftime(
        rng.choice(["%Y-%m-%d", "%Y%m%d", " %Y%m%d  "])
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    products = [*PRODUCT_IDS, 2, 2, UNKNOWN_PRODUCT, None]
    lines = [
        (
            line_id,
            rng.randrange(500),
            rng.choice(BRANCH_IDS),
            rng.choice(products),
            (
                rng.choice([None, -2, 0, 1, 1, 2, 3, 9])
                if rng.random() < 0.997
                else INT_MAX
            ),
            _random_timestamp(rng, 3, 10) if rng.random() < 0.95 else None,
            _random_timestamp(rng, 7, 11),
        )
        for line_id in range(-5, 1500)
    ]
    messages = [
        (
            message_id,
            rng.choice(BRANCH_IDS),
            rng.choice(products),
            _random_date_string(rng, 3, 9),
            rng.choice([None, -1, 0, 0, 4, 30, INT_MAX]),
            rng.choice(EDGE_CASE_NAMES),
            _random_timestamp(rng, 7, 9),
        )
        for message_id in range(400)
    ]
    calls = [
        (
            call_id,
            _random_timestamp(rng, 0, 0),
            rng.choice(
                [
                    "plan",
                    "load",
                    " PLAN",
                    "Load ",
                    "plan",
                    "load",
                    "\tplan",
                    "purge",
                    None,
                ]
            ),
            _random_date_string(rng, -4, 16),
            rng.choice([None, _random_date_string(rng, -12, 3)]),
            rng.choice([None, -1, 0, 1, 2, 3, 3, 30, INT_MAX]),
            rng.choice([None, None, 123, *BRANCH_IDS]),
            rng.choice([None, None, None, 0, 2, 6, 9]),
        )
        for call_id in range(120)
    ]
    return {
        "box_type": [
            (0, 27),
            (1, 1),
            (2, 4),
            (3, 4),
            (4, None),
            (5, 0),
            (6, -6),
            (7, INT_MAX),
        ],
        "product": [
            *zip(
                PRODUCT_IDS,
                rng.sample(EDGE_CASE_NAMES, 10),
                [2, 1, 0, 3, 4, 5, 6, None, 44, 7],
                strict=True,
            )
        ],
        "branch": [
            *zip(
                BRANCH_IDS,
                [
                    None,
                    EDGE_CASE_NAMES[5],
                    "Twin",
                    "Twin",
                    EDGE_CASE_NAMES[8],
                    EDGE_CASE_NAMES[9],
                ],
                strict=True,
            ),
            (12, "Closed"),
        ],
        "sale": _random_daily_rows(
            rng, -75, 6, [None, -7, -2, -1, 0, 0, 1, 2, 3, 4, 6, 27, 60], with_dw=True
        ),
        "remain": _random_daily_rows(
            rng, -30, 5, [None, -3, 0, 0, 1, 4, 8, 27, 54, 200], with_dw=False
        ),
        "stored_sales_plan": _random_daily_rows(
            rng, -16, 13, [None, -5, 0, 1, 2, 4, 8, 9, 27], with_dw=True
        ),
        "stored_load_plan": _random_daily_rows(
            rng, -20, 13, [None, -1, 0, 1, 1, 2, 3, 5], with_dw=False
        ),
        "till_line": _with_duplicates(rng, lines),
        "stock_message": _with_duplicates(rng, messages),
        "plan_call": calls,
        # Centres reuse the store IDs, so the unknown store ID also serves as an unknown centre ID.
        "centre": [(centre, None) for centre in BRANCH_IDS],
        "centre_route": [
            (
                branch,
                rng.choice([*BRANCH_IDS, UNKNOWN_BRANCH]),
                rng.choice([None, 0, 5, 5]),
            )
            for branch in BRANCH_IDS[1:] * 3
        ],
        "centre_stock": _random_daily_rows(
            rng, -5, 6, [None, -2, 0, 1, 3, 9], with_dw=False
        ),
        "centre_capacity": [
            (
                FIRST_DAY + timedelta(offset),
                centre,
                rng.choice([None, -1, 0, 2, 3, 5, 8, 8, 40, INT_MAX]),
            )
            for offset in range(-5, 7)
            for centre in [*BRANCH_IDS, UNKNOWN_BRANCH]
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ],
        "product_family": [
            (product, rng.choice([None, 0, 0, 2**40]))
            for product in [*PRODUCT_IDS[1:], UNKNOWN_PRODUCT]
        ],
        "shelf_day": [
            (*row, rng.choice([None, -1, 0, 5, 5, 5, 5, 5]))
            for row in _random_daily_rows(
                rng, -34, -20, [None, -2, 0, 1, 4, 30], with_dw=False
            )
        ],
    }
