"""Conversions between units and boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.boxes import how_many_boxes

# A product is shippable only if its box capacity is known and positive.
IS_SHIPPABLE = "count_of_units > 0"
IS_UNSHIPPABLE = "count_of_units IS NULL OR count_of_units <= 0"


def product_packaging(product: DataFrame, box_type: DataFrame) -> DataFrame:
    """Return each product that has a known box type, with its units per box."""
    return product.join(box_type, "box_type_id").select(
        "product_id", "name", "box_type_id", "count_of_units"
    )


def with_box_size(
    df: DataFrame, product: DataFrame, box_type: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``box_type_id`` and ``count_of_units`` to rows that have a ``product_id``.

    The dimension tables are joined separately so that Spark bases its broadcast decision on each
    table's size on disk rather than on a size estimate for their join.
    """
    return (
        df.join(product.select("product_id", "box_type_id"), "product_id", how)
        .join(box_type, "box_type_id", how)
        .select(*df.columns, "box_type_id", "count_of_units")
    )


def filter_shippable(
    df: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Keep rows whose product has a positive box capacity, and add that capacity as ``count_of_units``."""
    return (
        with_box_size(df, product, box_type, "inner")
        .filter(IS_SHIPPABLE)
        .drop("box_type_id")
    )


def round_to_boxes(
    requirements: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Add the ``box_count`` that covers each shippable row's ``need``."""
    return filter_shippable(requirements, product, box_type).withColumn(
        "box_count", how_many_boxes("need")
    )


def shipment_units(
    load_plan: DataFrame, product: DataFrame, box_type: DataFrame
) -> DataFrame:
    """Convert each planned shipment with a known box type from boxes to units."""
    units = F.col("load_plan_box_count").cast("bigint") * F.col("count_of_units")
    return with_box_size(load_plan, product, box_type, "inner").select(
        *load_plan.columns, units.alias("unit_count")
    )
