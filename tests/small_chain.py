"""Test data for six series, small enough to verify by hand, for the three days starting Thursday 2020-02-06.

(store, product)  cases covered
(1, 2)            both history boundaries; zero-sales days ignored; 61.5 truncated to 61; a stock count dated
                  the first day ignored; a sale on the day of the stock count not subtracted
(3, 6)            a stale stock count rolled forward; net demand is an exact multiple of the box size
(3, 2)            stock exceeds demand
(4, 2)            no stock count; the store has the same name as store 3
(1, 7)            sales exceed the counted stock
(1, 6)            only zero sales
"""

SMALL_CHAIN = {
    "box_type": [(1, 27), (2, 10), (3, 1), (4, 0)],
    "product": [(2, "Milk", 1), (6, "Bread", 2), (7, "Cake", 3), (0, "Salt", 4)],
    "branch": [(1, "North"), (3, "South"), (4, "South"), (0, "Depot")],
    "sale": [
        ("2020-01-01", 3, 1, 2, 999),
        ("2020-01-02", 4, 1, 2, 60),
        ("2020-01-03", 5, 1, 2, 50),
        ("2020-01-04", 6, 1, 2, 53),
        ("2020-01-09", 4, 1, 2, 0),
        ("2020-01-16", 4, 1, 2, 63),
        ("2020-02-05", 3, 1, 2, 7),
        ("2020-02-06", 4, 1, 2, 500),
        ("2020-01-23", 4, 3, 6, 10),
        ("2020-01-30", 4, 3, 6, 15),
        ("2020-01-31", 5, 3, 6, 20),
        ("2020-02-03", 1, 3, 6, 4),
        ("2020-02-04", 2, 3, 6, 5),
        ("2020-02-05", 3, 3, 6, 3),
        ("2020-01-30", 4, 3, 2, 5),
        ("2020-01-30", 4, 4, 2, 5),
        ("2020-02-01", 6, 1, 7, 3),
        ("2020-02-04", 2, 1, 7, 9),
        ("2020-01-30", 4, 1, 6, 0),
    ],
    "remain": [
        ("2020-02-01", 1, 2, 90),
        ("2020-02-05", 1, 2, 20),
        ("2020-02-06", 1, 2, 777),
        ("2020-02-03", 3, 6, 20),
        ("2020-02-05", 3, 2, 100),
        ("2020-02-03", 1, 7, 2),
    ],
    "stored_sales_plan": [
        ("2020-02-05", 3, 1, 2, 11),
        ("2020-02-06", 4, 1, 2, 50),
        ("2020-02-06", None, 0, 6, None),
        ("2020-02-07", 5, 0, 6, 8),
        ("2020-02-07", 5, 0, 6, 8),
        ("2020-02-08", 6, 1, 0, 4),
        ("2020-02-13", 4, 1, 2, 13),
    ],
    "stored_load_plan": [
        ("2020-02-05", 1, 2, 1),
        ("2020-02-06", 1, 2, 9),
        ("2020-02-06", 0, 7, None),
        ("2020-02-06", 4, 7, 2),
        ("2020-02-09", 1, 2, 3),
    ],
}

# store, product, demand, stock, boxes, units
SHIPMENT_FROM_HISTORY = [
    (1, 2, 164, 20, 6, 162),
    (1, 6, 0, 0, 0, 0),
    (1, 7, 3, 0, 3, 3),
    (3, 2, 5, 100, 0, 0),
    (3, 6, 32, 12, 2, 20),
    (4, 2, 5, 0, 1, 27),
]
