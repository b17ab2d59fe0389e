"""Job arguments: dates, periods and the store/product scope, validated before a job runs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted date formats: yyyy-MM-dd and yyyyMMdd.
DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}"

Day = date | str


class BadArgument(ValueError):
    """Raised for an invalid job argument, before any output is written."""


def parse_date(value: Day, name: str = "day") -> date:
    """Return ``value`` as a date. Strings must be formatted as yyyy-MM-dd or yyyyMMdd."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(DAY_PATTERN, value.strip(" ")):
        try:
            return date.fromisoformat(value.strip(" "))
        except ValueError as error:
            raise BadArgument(f"{name} is not a real date: {value!r}") from error
    raise BadArgument(
        f"{name} must be a date written yyyy-MM-dd or yyyyMMdd, not {value!r}"
    )


def validate_integer(value: int, name: str, at_least: int | None = None) -> int:
    """Return ``value`` if it is an integer no smaller than ``at_least``; otherwise raise ``BadArgument``."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise BadArgument(f"{name} must be a whole number, not {value!r}")
    if at_least is not None and value < at_least:
        raise BadArgument(f"{name} must be at least {at_least}, not {value}")
    return value


@dataclass(frozen=True)
class Period:
    """A range of ``day_count`` consecutive dates starting at ``first_day``, which may be a string."""

    first_day: date
    day_count: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "first_day", parse_date(self.first_day, "first_day"))
        validate_integer(self.day_count, "day_count", at_least=1)

    @classmethod
    def week(cls, first_plan_day: Day) -> Period:
        """Return the seven-day plan week starting at ``first_plan_day``, which can be any weekday."""
        return cls(parse_date(first_plan_day, "first_plan_day"), 7)

    @classmethod
    def before(cls, day: Day, day_count: int) -> Period:
        """Return the period of ``day_count`` days ending the day before ``day``."""
        validate_integer(day_count, "day_count", at_least=1)
        return cls(parse_date(day) - timedelta(day_count), day_count)

    @classmethod
    def through(cls, first_day: date, last_day: date) -> Period:
        return cls(first_day, (last_day - first_day).days + 1)

    @property
    def last_day(self) -> date:
        return self.first_day + timedelta(
            min(self.day_count - 1, (date.max - self.first_day).days)
        )

    def dates(self) -> list[date]:
        return [self.first_day + timedelta(offset) for offset in range(self.day_count)]

    def holds(self, date_column: str) -> Column:
        """Return a range predicate on ``date_column`` that Spark can push down to the scan."""
        return F.col(date_column).between(self.first_day, self.last_day)


@dataclass(frozen=True)
class Scope:
    """Optional store and product filters for a run. None means no filter; 0 is a valid id."""

    branch_id: int | None = None
    product_id: int | None = None

    def __post_init__(self) -> None:
        for name, value in self._limits():
            validate_integer(value, name)

    def _limits(self) -> list[tuple[str, int]]:
        return [
            (name, value) for name, value in vars(self).items() if value is not None
        ]

    def condition(self) -> Column:
        condition = F.lit(True)
        for name, value in self._limits():
            condition &= F.col(name) == value
        return condition

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition()) if self._limits() else df


ALL_STORES_SCOPE = Scope()
