"""Reports and exports for planners, the warehouse and the stores."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import exports, reporting
from shelfcast.queries.standard import HORIZON, REPORT_PRODUCT_ID
from shelfcast.sources.database import Database


def sales_vs_plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of one product's actual and forecast sales, by store and weekday."""
    return reporting.sales_report(
        Database(spark, data_dir), product_id=REPORT_PRODUCT_ID
    )


def stock_plan_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of one product's stock, forecast and planned shipments, by store."""
    return reporting.stock_report(
        Database(spark, data_dir),
        product_id=REPORT_PRODUCT_ID,
        date_from=HORIZON.first_day,
        date_to=HORIZON.last_day,
    )


def planning_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the planning sheet: sales, plan, stock and shipments per store, product and day."""
    return reporting.publish_planning_sheet(Database.trial(spark, data_dir)).read()


def delivery_notes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every store's delivery notes as CSV and read the exported rows back."""
    return exports.read_delivery_notes(
        spark, exports.export_delivery_notes(Database.trial(spark, data_dir))
    )
