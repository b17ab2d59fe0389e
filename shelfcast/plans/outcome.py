"""Result types returned by the planning jobs. A failed job raises an exception instead."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class JobResult:
    table: str
    first_day: date
    last_day: date
    rows_written: int


@dataclass(frozen=True)
class ShipmentResult(JobResult):
    series_set_aside: int
    days_without_plan: int


@dataclass(frozen=True)
class ReplenishmentResult(JobResult):
    series_set_aside: int
    # Planned units not covered by stock or shipments, keyed by date.
    uncovered_units: dict[str, int]
