"""Arithmetic helpers for unit counts, which remain integers from point of sale to shipment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str


def to_column(value: Operand) -> Column:
    return F.col(value) if isinstance(value, str) else value


def div(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", to_column(dividend), to_column(divisor))


def or_zero(value: Operand) -> Column:
    return F.coalesce(value, F.lit(0))


def at_least_zero(value: Operand) -> Column:
    """Return ``value``, or 0 if it is negative or null."""
    return F.greatest(value, F.lit(0))


def total(value: Operand) -> Column:
    """Aggregate function: sum ``value``, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def truncated_mean(units: Operand, row_count: Operand) -> Column:
    """Return ``units / row_count`` truncated toward zero (61.5 gives 61, -1.5 gives -1), or null for zero rows."""
    return div(units, F.nullif(row_count, F.lit(0)))


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return ``numerator / denominator``, or null unless ``denominator`` is positive."""
    return F.when(
        to_column(denominator) > 0, to_column(numerator) / to_column(denominator)
    )


def to_exact_decimal(value: Operand) -> Column:
    """Cast a BIGINT to decimal so that multiplication neither overflows nor loses precision."""
    return to_column(value).cast("decimal(19, 0)")


def prorate_with_remainder(
    supply: Operand, weight: Operand, total_weight: Operand
) -> tuple[Column, Column]:
    """Return the exact integer quotient and remainder of ``supply * weight / total_weight``.

    Decimal division is much slower than BIGINT division, so it is used only when the product overflows.
    """
    product = F.try_multiply(to_column(supply).cast("bigint"), weight)
    decimal_product = to_exact_decimal(supply) * to_exact_decimal(weight)
    return (
        F.coalesce(
            div(product, total_weight),
            div(decimal_product, to_exact_decimal(total_weight)),
        ),
        F.coalesce(
            product % to_column(total_weight),
            (decimal_product % to_exact_decimal(total_weight)).cast("bigint"),
        ),
    )
