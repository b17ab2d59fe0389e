"""Command-line interface: ``python -m shelfcast <job> --source DIR --target DIR [options]``.

A job prints one line of JSON and exits with 0 on success, 2 for an invalid argument and 1 for any other error.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.arguments import BadArgument
from shelfcast.learning import (
    clusters,
    demand,
    histories,
    listings,
    stockout,
    substitution,
)
from shelfcast.plans import (
    call_queue,
    centres,
    exports,
    forecasting,
    intake,
    loading,
    positions,
    reporting,
    shipping,
)
from shelfcast.plans.outcome import JobResult
from shelfcast.plans.sql_access import register_sql_objects
from shelfcast.queries import all_queries
from shelfcast.session import start_session
from shelfcast.sources.database import Database
from shelfcast.sources.scratch import cleanup_scratch
from shelfcast.sources.table import Table
from shelfcast.streaming.planning import LiveLoadPlan, NextShipment, RollingForecast
from shelfcast.streaming.sales import DemandWindows, LiveDailySales, PlanOverrunAlerts
from shelfcast.streaming.sessions import TradingSessions
from shelfcast.streaming.shelves import StockoutRecovery, LiveStock

log = logging.getLogger(__name__)

STREAMS = {
    job.name: job
    for job in (
        LiveDailySales,
        RollingForecast,
        LiveLoadPlan,
        NextShipment,
        LiveStock,
        PlanOverrunAlerts,
        DemandWindows,
        TradingSessions,
        StockoutRecovery,
    )
}


def _run_stream(
    database: Database,
    *,
    stream: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Table:
    """Run a streaming job; without --every, process the available data and stop."""
    job = STREAMS[stream](database)
    job.start(every, files_per_batch).awaitTermination()
    return job.table


def _run_query(database: Database, *, query: str) -> DataFrame:
    """Run a predefined query on the source tables and save its result."""
    return all_queries()[query](database.spark, database.source.path)


def _run_sql(database: Database, *, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the tables and save its result."""
    register_sql_objects(database)
    return database.spark.sql(statement)


JOBS: dict[str, Callable] = {
    "load": loading.load_database,
    "forecast": forecasting.forecast_week,
    "ship": shipping.plan_shipment,
    "cycle": shipping.run_cycle,
    "distribute": centres.distribute_shipments,
    "replenish": centres.replenish_stores,
    "plan-purchases": centres.plan_purchases,
    "refresh": forecasting.refresh_for_late_lines,
    "backfill": forecasting.backfill_sales_plans,
    "check-calls": call_queue.validate_calls,
    "preview-calls": call_queue.preview_calls,
    "forecast-calls": call_queue.run_forecast_calls,
    "load-calls": call_queue.run_load_calls,
    "daily-sales": intake.store_daily_sales,
    "book-sales": intake.book_till_lines,
    "merge-stock": intake.merge_stock_counts,
    "settle-stock": positions.settle_stock,
    "sales-report": reporting.sales_report,
    "stock-report": reporting.stock_report,
    "weekday-report": reporting.weekday_report,
    "planning-sheet": reporting.publish_planning_sheet,
    "trace-stockouts": reporting.trace_stockouts,
    "delivery-notes": exports.export_delivery_notes,
    "learn-forecast": demand.learn_sales_forecast,
    "learn-ceiling": demand.learn_demand_ceiling,
    "learn-stockouts": stockout.learn_stockout_risk,
    "learn-listings": listings.learn_new_listing_demand,
    "learn-substitution": substitution.learn_substitution,
    "learn-shelf-study": substitution.learn_from_shelf_study,
    "clean-histories": histories.clean_histories,
    "cluster-stores": clusters.cluster_branches,
    "stream": _run_stream,
    "query": _run_query,
    "sql": _run_sql,
}

# Each job exposes the options that match its parameter names.
OPTIONS = {
    "first_plan_day": {"help": "first day of the plan week, yyyy-MM-dd or yyyyMMdd"},
    "first_analyze_day": {"help": "first day of sales history (default: all of it)"},
    "first_day": {"help": "first day the goods are on sale, or first day to predict"},
    "position_day": {
        "help": "the morning of a stored stock position, which stands for all earlier counts and sales"
    },
    "changed_since": {
        "help": "earliest date of the counts and sales that came too late for the stored positions"
    },
    "day_count": {"type": int, "help": "number of days to cover"},
    "product_id": {"type": int, "help": "only this product"},
    "branch_id": {"type": int, "help": "only this store"},
    "dw": {"type": int, "help": "only this weekday, Monday 1 to Sunday 7"},
    "date_from": {"help": "first day of forecast to list"},
    "date_to": {"help": "last day of forecast to list"},
    "dates": {"nargs": "+", "help": "only these shipment dates"},
    "history_weeks": {"type": int, "help": "weeks of history behind each forecast"},
    "training_days": {
        "type": int,
        "help": "days of labelled mornings to fit the classifier on",
    },
    "quantile": {"type": float, "help": "share of days that the ceiling should cover"},
    "cluster_count": {"type": int, "help": "number of clusters"},
    "stream": {"choices": STREAMS, "help": "the live table to keep"},
    "every": {"help": "time between batches, such as '15 minutes'"},
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "query": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "the SQL text"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Forecasts and shipments for a grocery chain."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables; never changed"
        )
        subparser.add_argument(
            "--target", required=True, help="folder that jobs write to"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
    return parser


def _run_job(
    spark: SparkSession, job: str, source: str, target: str, **options: object
) -> dict:
    """Run a job and return its output location. A DataFrame result is saved under ``results``."""
    database = Database(spark, source, target)
    result = JOBS[job](database, **options)
    if isinstance(result, JobResult):
        return dataclasses.asdict(result)
    if isinstance(result, DataFrame):
        table_name = f"results/{options.get('query', job)}"
        return {
            "table": database.path_of(table_name),
            "rows_written": database.save(table_name, result).read().count(),
        }
    return {"table": result.path if isinstance(result, Table) else result}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, reusing the active Spark session if there is one, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    owns_session = SparkSession.getActiveSession() is None
    spark = start_session() if owns_session else SparkSession.active()
    try:
        exit_code, result = 0, {"status": "ok", **_run_job(spark, **options)}
    except BadArgument as error:
        exit_code, result = 2, {"status": "refused", "reason": str(error)}
    except Exception as error:
        log.exception("job %s failed", options["job"])
        exit_code, result = 1, {
            "status": "failed",
            "reason": str(error).partition("\n")[0],
        }
    finally:
        if owns_session:
            cleanup_scratch(spark)
            spark.stop()
    print(json.dumps({"job": options["job"], **result}, default=str))
    return exit_code
