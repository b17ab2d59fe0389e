from datetime import date, datetime

import pytest

from shelfcast import BadArgument, Period, Scope
from shelfcast.arguments import parse_date
from tests.awkward_chain import INVALID_DATE_STRINGS


@pytest.mark.parametrize(
    "value", ["2020-02-06", "20200206", " 20200206 ", date(2020, 2, 6)]
)
def test_parse_date_accepts_supported_formats(value):
    assert parse_date(value) == date(2020, 2, 6)


@pytest.mark.parametrize(
    "value", [*INVALID_DATE_STRINGS, "2020-W06-4", 20200206, datetime(2020, 2, 6)]
)
def test_invalid_date_raises_error_with_argument_name(value):
    with pytest.raises(BadArgument, match="first_day"):
        parse_date(value, "first_day")


@pytest.mark.parametrize("day_count", [0, -1, None, 1.5, "3", True])
def test_period_requires_positive_integer_day_count(day_count):
    with pytest.raises(BadArgument, match="day_count"):
        Period("2020-02-06", day_count)


def test_period_bounds():
    assert Period("20200228", 3).dates() == [
        date(2020, 2, 28),
        date(2020, 2, 29),
        date(2020, 3, 1),
    ]
    assert Period.before("2020-02-06", 35) == Period("2020-01-02", 35)
    assert Period("2020-02-06", 2**31).last_day == date.max


def test_scope_rejects_non_integer_ids():
    with pytest.raises(BadArgument, match="product_id"):
        Scope(product_id="6")
