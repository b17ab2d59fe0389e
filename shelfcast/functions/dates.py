"""Helpers for weekdays, plan weeks and date parsing. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.arguments import DAY_PATTERN
from shelfcast.functions.arithmetic import Operand, to_column

WEEKDAYS = range(1, 8)
WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekday(day: Operand) -> Column:
    """Return the ISO day of week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def plan_week_start(day: Operand) -> Column:
    """Return the latest Thursday on or before ``day``."""
    return F.next_day(F.date_sub(day, 7), "Thu")


def build_weekday_array(template: str) -> Column:
    """Build a seven-element array, Monday first, by evaluating the SQL ``template`` for each ``{dw}``.

    With an aggregate expression as the template, all weekdays of a series are computed in a single shuffle.
    """
    return F.expr(f"array({', '.join(template.format(dw=dw) for dw in WEEKDAYS)})")


def parse_date_column(text: Operand) -> Column:
    """Parse a yyyy-MM-dd or yyyyMMdd string, ignoring surrounding spaces. Any other input returns null."""
    trimmed = F.trim(text)
    with_dashes = F.regexp_replace(trimmed, r"^([0-9]{4})([0-9]{2})", "$1-$2-")
    return F.when(
        trimmed.rlike(rf"\A(?!0000)(?:{DAY_PATTERN})\z"), with_dashes.try_cast("date")
    )


def seconds_between(start: Operand, end: Operand) -> Column:
    """Return the wall-clock difference between two TIMESTAMP_NTZ values, in whole seconds."""
    return (to_column(end) - to_column(start)).cast("interval second").cast("bigint")


def time_slot_index(timestamp: Operand, minutes: int) -> Column:
    """Return the index of the ``minutes``-long time bucket containing ``timestamp``. Indexes increase with time."""
    epoch_minute = (
        F.unix_date(F.to_date(timestamp)).cast("bigint") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )
    return F.floor(epoch_minute / minutes)
