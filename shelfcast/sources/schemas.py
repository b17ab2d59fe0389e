"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
MOMENT = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with ``columns`` added, overriding the type of any that already exist."""
    return schema_of(**{field.name: field.dataType for field in schema} | columns)


INPUT_SCHEMAS = {
    "box_type": schema_of(box_type_id=BIGINT, count_of_units=INT),
    "product": schema_of(product_id=BIGINT, name=STRING, box_type_id=BIGINT),
    "branch": schema_of(branch_id=BIGINT, name=STRING),
    "sale": schema_of(
        sale_date=DATE, dw=INT, branch_id=BIGINT, product_id=BIGINT, sale_count=INT
    ),
    "remain": schema_of(
        remain_date=DATE, branch_id=BIGINT, product_id=BIGINT, remain_count=INT
    ),
    "stored_sales_plan": schema_of(
        sale_plan_date=DATE,
        dw=INT,
        branch_id=BIGINT,
        product_id=BIGINT,
        sale_plan_count=INT,
    ),
    "stored_load_plan": schema_of(
        load_plan_date=DATE,
        branch_id=BIGINT,
        product_id=BIGINT,
        load_plan_box_count=INT,
    ),
    "till_line": schema_of(
        line_id=BIGINT,
        receipt_id=BIGINT,
        branch_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        sold_at=MOMENT,
        received_at=MOMENT,
    ),
    "stock_message": schema_of(
        message_id=BIGINT,
        branch_id=BIGINT,
        product_id=BIGINT,
        remain_day=STRING,
        remain_count=INT,
        note=STRING,
        received_at=MOMENT,
    ),
    "plan_call": schema_of(
        call_id=BIGINT,
        called_at=MOMENT,
        job_name=STRING,
        first_day=STRING,
        first_analyze_day=STRING,
        day_count=INT,
        branch_id=BIGINT,
        product_id=BIGINT,
    ),
    "centre": schema_of(centre_id=BIGINT, name=STRING),
    "centre_route": schema_of(branch_id=BIGINT, centre_id=BIGINT, distance_km=INT),
    "centre_stock": schema_of(
        stock_date=DATE, centre_id=BIGINT, product_id=BIGINT, on_hand_boxes=INT
    ),
    "centre_capacity": schema_of(capacity_date=DATE, centre_id=BIGINT, limit_boxes=INT),
    "product_family": schema_of(product_id=BIGINT, family_id=BIGINT),
    "shelf_day": schema_of(
        shelf_date=DATE,
        branch_id=BIGINT,
        product_id=BIGINT,
        sale_count=INT,
        remain_count=INT,
    ),
}

DIMENSIONS = ("box_type", "product", "branch")

# The date column and the count column of each daily table.
DATE_COLUMN = {
    "sale": "sale_date",
    "remain": "remain_date",
    "stored_sales_plan": "sale_plan_date",
    "stored_load_plan": "load_plan_date",
}
COUNT_COLUMN = {
    "sale": "sale_count",
    "remain": "remain_count",
    "stored_sales_plan": "sale_plan_count",
    "stored_load_plan": "load_plan_box_count",
}

# Schemas of the planning tables as written by jobs. Summed counts are widened to BIGINT, and audit columns
# record what last wrote each row. They are null for rows never written by a sales merge, message or queued call.
MANAGED_SCHEMAS = {
    **{name: INPUT_SCHEMAS[name] for name in DIMENSIONS},
    "sale": extend_schema(INPUT_SCHEMAS["sale"], sale_count=BIGINT, outcome=STRING),
    "remain": extend_schema(
        INPUT_SCHEMAS["remain"], message_id=BIGINT, received_at=MOMENT
    ),
    "stored_sales_plan": extend_schema(
        INPUT_SCHEMAS["stored_sales_plan"], call_id=BIGINT
    ),
    "stored_load_plan": extend_schema(
        INPUT_SCHEMAS["stored_load_plan"], load_plan_box_count=BIGINT, call_id=BIGINT
    ),
}


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` unless ``actual_schema`` has every declared column with the right type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in INPUT_SCHEMAS[table_name]
    }
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {table_name}: {'; '.join(mismatches)}")
