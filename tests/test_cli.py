import json
import shlex

import pytest

from shelfcast.cli import JOBS, main
from tests.support import data_dir, collect_sorted_rows


@pytest.fixture
def run(small_chain, capsys):
    """Provide a function that runs a CLI job on the small-chain dataset and returns its exit code and report."""

    def run_job(job: str, *options: str) -> tuple[int, dict]:
        exit_code = main(
            [
                job,
                "--source",
                small_chain.source.path,
                "--target",
                small_chain.target,
                *options,
            ]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run_job


def test_forecast_then_ship_then_report(spark, run):
    exit_code, report = run(
        "forecast", "--first-plan-day", "20200206", "--first-analyze-day", "2020-01-02"
    )
    assert (exit_code, report["status"], report["rows_written"]) == (0, "ok", 42)
    exit_code, report = run(
        "ship", "--first-day", "2020-02-06", "--day-count", "3", "--product-id", "2"
    )
    assert (exit_code, report["rows_written"]) == (0, 3)
    assert run("sales-report", "--product-id", "2")[1]["rows_written"] == 25
    date_args = "--date-from", "20200206", "--date-to", "20200208"
    assert run("stock-report", "--product-id", "2", *date_args)[1]["rows_written"] == 15
    assert (
        run("weekday-report", "--branch-id", "3", "--product-id", "6")[1][
            "rows_written"
        ]
        == 6
    )
    statement = """
        SELECT dw, load_plan_box_count, how_many_boxes(max_dw_count, 27) AS peak_boxes
        FROM stored_load_plan
        JOIN planning_week(DATE '2020-02-06') ON sale_plan_date = load_plan_date
        JOIN sales_summary USING (branch_id, product_id, dw)
        WHERE branch_id = 1
    """
    _, report = run("sql", "--statement", statement)
    assert collect_sorted_rows(spark.read.parquet(report["table"])) == [(4, 6, 19)]


def test_all_jobs_run_end_to_end_on_upstream_output(spark, tmp_path, capsys):
    week_option = "--first-plan-day 2020-02-20"
    commands = [
        "load",
        "daily-sales",
        "check-calls",
        "preview-calls",
        "forecast-calls",
        "load-calls",
        "book-sales",
        "merge-stock",
        f"forecast {week_option}",
        f"refresh {week_option}",
        "ship --first-day 2020-02-20 --day-count 2",
        "settle-stock --position-day 2020-02-13",
        "ship --first-day 2020-02-20 --day-count 2 --position-day 2020-02-13",
        "cycle --first-day 2020-02-20 --day-count 2",
        "distribute --dates 2020-02-06",
        "replenish --first-day 2020-02-06 --day-count 2",
        "plan-purchases --first-day 2020-02-06",
        "delivery-notes --dates 2020-02-20",
        "sales-report --product-id 2",
        "stock-report --product-id 2 --date-from 20200220 --date-to 20200221",
        "weekday-report --dw 4",
        "planning-sheet",
        "trace-stockouts --product-id 2",
        "backfill --history-weeks 2",
        f"learn-forecast {week_option}",
        f"learn-ceiling {week_option} --quantile 0.95",
        "learn-stockouts --first-day 2020-02-20 --day-count 1 --training-days 35",
        "learn-listings --first-day 2020-02-06",
        "learn-substitution",
        "learn-shelf-study",
        "clean-histories",
        "cluster-stores --cluster-count 2",
        "stream --stream live_load_plan",
        "query --query dead_stock",
        "sql --statement 'TABLE sales_summary'",
    ]
    reports = {}
    for command in commands:
        exit_code = main(
            [
                *shlex.split(command),
                "--source",
                data_dir("sf0.001"),
                "--target",
                str(tmp_path),
            ]
        )
        report = json.loads(capsys.readouterr().out)
        assert exit_code == 0, report
        reports[report["job"]] = report
    assert set(reports) == set(JOBS)
    # The forecast already includes the booked sales lines, so refresh is the only job that writes no rows.
    assert [
        job for job, report in reports.items() if report.get("rows_written") == 0
    ] == ["refresh"]

    ship_df, cycle_df = (
        spark.read.parquet(reports[job]["table"]) for job in ("ship", "cycle")
    )
    ship_df = ship_df.filter("load_plan_date = '2020-02-20'").select(
        "branch_id", "product_id", "load_plan_box_count"
    )
    assert collect_sorted_rows(ship_df) == collect_sorted_rows(
        cycle_df.select("branch_id", "product_id", "box_count")
    )


def test_sql_job_accepts_unaliased_columns(spark, run):
    _, report = run(
        "sql", "--statement", "SELECT count(*), max(sale_count) * 1.5 FROM sale"
    )
    assert collect_sorted_rows(spark.read.parquet(report["table"])) == [(19, 1498.5)]


def test_query_job_writes_named_query_result(run):
    exit_code, report = run("query", "--query", "product_packaging")
    assert (exit_code, report["rows_written"]) == (0, 4) and report["table"].endswith(
        "results/product_packaging"
    )


def test_exit_codes_distinguish_invalid_arguments_from_job_failure(run):
    exit_code, report = run("ship", "--first-day", "2020-02-06", "--day-count", "0")
    assert (exit_code, report["status"]) == (2, "refused")
    exit_code, report = run("book-sales")
    assert (exit_code, report["status"]) == (1, "failed") and "till_line" in report[
        "reason"
    ]


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and "--source" in capsys.readouterr().out
