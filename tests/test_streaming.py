"""Streaming output tables must not depend on arrival order, batch boundaries or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import Database
from shelfcast.streaming.planning import LiveLoadPlan, NextShipment, RollingForecast
from shelfcast.streaming.sales import DemandWindows, LiveDailySales, PlanOverrunAlerts
from shelfcast.streaming.sessions import TradingSessions
from shelfcast.streaming.shelves import StockoutRecovery, LiveStock
from tests.awkward_chain import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    create_df,
    collect_sorted_rows,
)

JOBS = {
    "stream_daily_sales": LiveDailySales,
    "stream_weekday_forecast": RollingForecast,
    "stream_load_replan": LiveLoadPlan,
    "stream_live_stock": LiveStock,
    "stream_plan_overrun": PlanOverrunAlerts,
    "stream_demand_windows": DemandWindows,
    "stream_trading_sessions": TradingSessions,
    "stream_back_on_shelf": StockoutRecovery,
    "stream_feeds_to_shipment": NextShipment,
}
EVENT_TIME_GETTERS = {
    "sale": lambda row: row[0],
    "till_line": lambda row: row[5] or row[6],
    "stock_message": lambda row: row[6],
}


def line(
    line_id: int,
    sold_at: str,
    quantity: int | None = 1,
    received_at: str = "2020-02-20 12:00",
) -> tuple:
    return (line_id, line_id, 1, 2, quantity, sold_at, received_at)


def run_all_streaming_jobs(
    database: Database, files_per_batch: int | None = None
) -> None:
    """Run all jobs concurrently and assert that all succeed or all fail, re-raising the first job's error."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        futures = [
            pool.submit(job_cls(database).catch_up, files_per_batch)
            for job_cls in JOBS.values()
        ]
    failed_jobs = [
        name for name, future in zip(JOBS, futures, strict=True) if future.exception()
    ]
    assert len(failed_jobs) in (0, len(JOBS)), failed_jobs
    futures[0].result()


@pytest.mark.parametrize("order", ["shuffled", "mostly in time"])
def test_output_is_independent_of_arrival_order_and_restarts(
    spark, database_with, stopped_at, order
):
    tables = generate_edge_case_tables(seed=1)
    rng = random.Random(0)
    # NextShipment merges into the stored sales history, which does not arrive incrementally, so write it up front.
    database_with().table("sale").overwrite(create_df(spark, "sale", tables["sale"]))
    batches = [{feed: [] for feed in EVENT_TIME_GETTERS} for _ in range(4)]
    for feed, get_event_time in EVENT_TIME_GETTERS.items():
        rows = sorted(tables.pop(feed), key=get_event_time)
        for index, row in enumerate(rows):
            use_random_batch = order == "shuffled" or rng.random() < 0.01
            batches[rng.randrange(4) if use_random_batch else 4 * index // len(rows)][
                feed
            ].append(row)

    run_all_streaming_jobs(database_with(**tables, **batches[0]))
    with stopped_at(r"target/\w+/_pending"):
        run_all_streaming_jobs(database_with(**batches[1]))
    with stopped_at(r"target/\w+/_log"):
        run_all_streaming_jobs(database_with(**batches[2]))
    database = database_with(**batches[3])
    run_all_streaming_jobs(database, files_per_batch=1)
    for name, job_cls in JOBS.items():
        assert_matches_sql(job_cls(database).read(), name, database.source.path)


def test_running_stream_picks_up_new_files_and_rewrites_only_affected_partitions(
    spark, database_with
):
    invalid_line = line(3, "2020-02-13 10:00", quantity=None)
    database = database_with(
        till_line=[line(1, "2020-02-12 10:00", 5, "2020-02-13 02:59:59"), invalid_line]
    )
    job = LiveDailySales(database)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        first_partition_files = list_data_files(job.table.path)
        database_with(
            till_line=[line(2, "2020-02-13 10:00", 7, "2020-02-14 03:00"), invalid_line]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.table.read()) == [
        ("2020-02-12", 3, 1, 2, 5, 0),
        ("2020-02-13", 4, 1, 2, 7, 7),
    ]
    assert (
        list_data_files(f"{job.table.path}/sale_date=2020-02-12")
        == first_partition_files
    )
    assert collect_sorted_rows(
        job.quarantine.table.read().select("line_id", "reason")
    ) == [(3, "missing_quantity")]


def test_stream_cleans_up_scratch_tables(spark, database_with):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    StockoutRecovery(
        database_with(till_line=[line(1, "2020-02-13 10:00")], stock_message=[])
    ).catch_up()
    assert list_data_files(checkpoint_dir) == files_before


def test_rolling_forecast_advances_and_drops_expired_series(database_with):
    RollingForecast(
        database_with(sale=[("2020-01-01", 3, 1, 1, 9), ("2020-01-02", 4, 1, 2, 8)])
    ).catch_up()
    forecast_df = RollingForecast(
        database_with(sale=[("2020-02-05", 3, 1, 2, 4)])
    ).catch_up()
    assert forecast_df.count() == 7
    assert collect_sorted_rows(forecast_df.filter("sale_plan_count > 0")) == [
        ("2020-02-06", 4, 1, 2, 8),
        ("2020-02-12", 3, 1, 2, 4),
    ]


def test_sessions_handle_midnight_store_closure_and_late_data(database_with):
    def process_batch(*lines: tuple) -> list[tuple]:
        sessions_df = TradingSessions(database_with(till_line=lines)).catch_up()
        return [row[3:5] for row in collect_sorted_rows(sessions_df)]

    seconds_per_day = 24 * 3600
    assert process_batch(line(1, "2020-02-01 23:30")) == [(1, None)]
    assert process_batch(line(2, "2020-02-10 23:30"), line(3, "2020-02-11 00:30")) == [
        (1, None),
        (1, 9 * seconds_per_day),
        (1, 3600),
    ]
    assert process_batch(line(4, "2020-02-11 09:30")) == [
        (1, None),
        (1, 9 * seconds_per_day),
        (1, 3600),
        (1, 9 * 3600),
    ]
    assert process_batch(line(5, "2020-02-11 00:00")) == [
        (1, None),
        (3, 9 * seconds_per_day),
        (1, 9 * 3600),
    ]


def test_live_stock_updates_when_feeds_arrive_separately(database_with):
    def process_batch(**feeds: list) -> list[tuple]:
        return collect_sorted_rows(
            LiveStock(database_with(**feeds))
            .catch_up()
            .select("remain_date", "sold_since", "stock")
        )

    assert (
        process_batch(
            till_line=[line(1, "2020-02-13 10:00", 2), line(2, "2020-02-14 10:00", 3)],
            stock_message=[],
        )
        == []
    )
    assert process_batch(
        stock_message=[(1, 1, 2, "20200212", 10, None, "2020-02-14 11:00")]
    ) == [("2020-02-12", 5, 5)]
    assert process_batch(till_line=[line(3, "2020-02-14 12:00", 9)]) == [
        ("2020-02-12", 14, 0)
    ]
    assert process_batch(
        stock_message=[(2, 1, 2, "20200213", 20, None, "2020-02-14 09:00")]
    ) == [("2020-02-13", 12, 8)]


def test_single_store_batch_does_not_rewrite_other_live_stock_files(database_with):
    messages = [
        (branch_id, branch_id, 2, "20200212", 10, None, "2020-02-13 08:00")
        for branch_id in range(12)
    ]
    job = LiveStock(database_with(stock_message=messages, till_line=[]))
    job.catch_up()
    files_before = set(job.read().inputFiles())
    stock_df = LiveStock(
        database_with(till_line=[line(1, "2020-02-13 10:00", 4)])
    ).catch_up()
    assert collect_sorted_rows(stock_df.select("branch_id", "stock")) == [
        (branch_id, 6 if branch_id == 1 else 10) for branch_id in range(12)
    ]
    assert len(files_before) > 6 and len(files_before - set(stock_df.inputFiles())) == 1


def test_live_load_plan_quarantines_each_invalid_message_once(database_with):
    day = "20200212"
    payloads = [
        (None, day, 1),
        (2, day, None),
        (2, day, -1),
        (2, "12.02.2020", 1),
        (2, day, 1),
    ]
    messages = [
        (message_id, 1, *payload, None, "2020-02-13 08:00")
        for message_id, payload in enumerate(payloads)
    ]
    database_with(stored_sales_plan=[], product=[], box_type=[])
    for _ in range(2):
        job = LiveLoadPlan(database_with(stock_message=messages))
        job.catch_up()
    reasons = [
        "missing_product_id",
        "missing_remain_count",
        "negative_remain_count",
        "unreadable_remain_day",
    ]
    assert collect_sorted_rows(
        job.quarantine.table.read().select("message_id", "reason")
    ) == list(enumerate(reasons))


def test_next_shipment_applies_late_counts_and_quarantines_invalid_rows(
    spark, database_with
):
    sale_rows = [
        ("2020-02-06", 4, branch_id, product_id, 30)
        for branch_id, product_id in ((1, 2), (5, 2), (1, 9))
    ]
    database = database_with(
        sale=sale_rows,
        remain=[],
        product=[(2, None, 1)],
        box_type=[(1, 10)],
        till_line=[
            line(1, "2020-02-12 10:00"),
            line(2, "2020-02-12 10:00", quantity=None),
        ],
        stock_message=[(1, 1, 2, "yesterday", 5, None, "2020-02-12 08:00")],
    )
    assert collect_sorted_rows(NextShipment(database).catch_up()) == [
        ("2020-02-13", branch_id, 2, 30, 0, 3) for branch_id in (1, 5)
    ]

    job = NextShipment(
        database_with(
            stock_message=[(2, 1, 2, "20200211", 16, None, "2020-02-12 23:00")]
        )
    )
    assert collect_sorted_rows(job.catch_up()) == [
        ("2020-02-13", 1, 2, 30, 15, 2),
        ("2020-02-13", 5, 2, 30, 0, 3),
    ]
    assert job.forecast.read().count() == 21
    assert collect_sorted_rows(job.unshippable.read().drop("store_bucket")) == [
        ("2020-02-13", 1, 9, 30, 0)
    ]
    for name, reason in (
        ("booking", "missing_quantity"),
        ("stock_counts", "unreadable_remain_day"),
    ):
        assert collect_sorted_rows(
            spark.read.parquet(database.path_of(f"quarantine/{name}")).select("reason")
        ) == [(reason,)]


def test_single_store_batch_does_not_rewrite_other_forecast_and_shipment_files(
    database_with,
):
    database = database_with(
        sale=[("2020-02-06", 4, branch_id, 2, 30) for branch_id in range(12)],
        remain=[],
        product=[(2, None, 1)],
        box_type=[(1, 10)],
        till_line=[line(1, "2020-02-12 10:00")],
        stock_message=[],
    )
    job = NextShipment(database)
    job.catch_up()
    files_before = [
        set(table.read().inputFiles()) for table in (job.forecast, job.table)
    ]
    shipment_df = NextShipment(
        database_with(till_line=[line(2, "2020-02-06 10:00", 11)])
    ).catch_up()
    assert dict(
        collect_sorted_rows(shipment_df.select("branch_id", "box_count"))
    ) == dict.fromkeys(range(12), 3) | {1: 5}
    for files, table in zip(files_before, (job.forecast, job.table), strict=True):
        assert len(files) > 6 and len(files - set(table.read().inputFiles())) == 1


def test_next_shipment_scans_first_batch_only_twice(database_with):
    database = database_with(
        sale=[],
        remain=[],
        product=[(2, None, 1)],
        box_type=[(1, 10)],
        till_line=[
            line(1, "2020-02-12 10:00"),
            line(2, "2020-02-12 10:00", quantity=None),
        ],
        stock_message=[(1, 1, 2, "20200211", 5, None, "2020-02-12 08:00")],
    )
    query = NextShipment(database).start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 3


def test_next_shipment_deduplicates_and_quarantines_nulls_across_batches(
    spark, database_with
):
    timestamp = "2020-02-12 10:00"
    lines = [
        line(1, timestamp, 4),
        line(2, None),
        line(3, timestamp, quantity=None),
        (4, 4, 1, None, 1, timestamp, timestamp),
    ]
    messages = [
        (1, 1, 2, "20200211", 9, None, timestamp),
        (2, 1, None, "20200211", 9, None, timestamp),
        (3, 1, 2, None, 9, None, timestamp),
    ]
    database = database_with(
        sale=[], remain=[], product=[(2, None, 1)], box_type=[(1, 10)]
    )
    for num_copies in (2, 0, 1):
        job = NextShipment(
            database_with(
                till_line=lines * num_copies, stock_message=messages * num_copies
            )
        )
        assert collect_sorted_rows(job.catch_up()) == [("2020-02-13", 1, 2, 0, 5, 0)]
    quarantined_lines_df, quarantined_messages_df = (
        spark.read.parquet(database.path_of(f"quarantine/{name}"))
        for name in ("booking", "stock_counts")
    )
    assert collect_sorted_rows(quarantined_lines_df.select("line_id", "reason")) == [
        (2, "missing_sold_at"),
        (3, "missing_quantity"),
        (4, "missing_product_id"),
    ]
    assert collect_sorted_rows(
        quarantined_messages_df.select("message_id", "reason")
    ) == [
        (2, "missing_product_id"),
        (3, "unreadable_remain_day"),
    ]
