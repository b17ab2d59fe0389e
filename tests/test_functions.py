from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import prorate_with_remainder, truncated_mean
from shelfcast.functions.boxes import how_many_boxes, register_how_many_boxes
from shelfcast.functions.dates import (
    time_slot_index,
    plan_week_start,
    parse_date_column,
    seconds_between,
    weekday,
)
from tests.awkward_chain import INVALID_DATE_STRINGS
from tests.support import create_df, sort_rows, collect_sorted_rows

# (units needed, box capacity, expected box count)
BOX_COUNT_CASES = [
    (144, 27, 6),
    (135, 27, 5),
    (1, 27, 1),
    (0, 27, 0),
    (-1, 27, 0),
    (-54, 27, 0),
    (None, 27, None),
    (5, None, None),
    (0, None, None),
    (-5, None, 0),
    (2147483647, 27, 79536432),
    (2**63 - 1, 2, 2**62),
]


@pytest.fixture(params=["DataFrame", "SQL"])
def rounding(request, spark):
    if request.param == "DataFrame":
        return how_many_boxes("need", "capacity")
    register_how_many_boxes(spark)
    register_how_many_boxes(spark)
    return F.expr("how_many_boxes(need, capacity)")


def test_box_rounding(spark, rounding):
    df = create_df(
        spark, "need BIGINT, capacity INT", [row[:2] for row in BOX_COUNT_CASES]
    )
    assert collect_sorted_rows(df.withColumn("boxes", rounding)) == sort_rows(
        BOX_COUNT_CASES
    )


@pytest.mark.parametrize("capacity", [0, -6])
def test_non_positive_box_capacity_raises(spark, rounding, capacity):
    with pytest.raises(PySparkException, match="box capacity must be positive"):
        create_df(spark, "need BIGINT, capacity INT", [(5, capacity)]).select(
            rounding
        ).collect()


def test_means_are_truncated_toward_zero(spark):
    df = create_df(spark, "units BIGINT, days BIGINT", [(123, 2), (-3, 2), (0, 0)])
    assert collect_sorted_rows(df.select(truncated_mean("units", "days"))) == [
        (None,),
        (-1,),
        (61,),
    ]


def test_proration_is_exact_when_intermediate_product_overflows_bigint(spark):
    cases = [(8, 3, 10), (2**62 + 1, 2**61 + 3, 2**62 + 7)]
    result = create_df(spark, "a BIGINT, b BIGINT, c BIGINT", cases).select(
        *prorate_with_remainder("a", "b", "c")
    )
    assert collect_sorted_rows(result) == [divmod(a * b, c) for a, b, c in cases]


def test_date_parsing_returns_null_for_invalid_strings(spark):
    valid_strings = ["2020-02-29", "20200229", "  20200229 "]
    df = create_df(
        spark, "text STRING", [(text,) for text in valid_strings + INVALID_DATE_STRINGS]
    )
    parsed = dict(collect_sorted_rows(df.withColumn("day", parse_date_column("text"))))
    assert parsed == dict.fromkeys(valid_strings, "2020-02-29") | dict.fromkeys(
        INVALID_DATE_STRINGS
    )


def test_weekday_and_plan_week_start(spark):
    days = [date(1969, 12, 25) + timedelta(offset) for offset in range(15)]
    result = create_df(spark, "day DATE", [(day,) for day in days]).select(
        "day", weekday("day"), plan_week_start("day")
    )
    assert collect_sorted_rows(result) == [
        (str(day), day.isoweekday(), str(days[i // 7 * 7]))
        for i, day in enumerate(days)
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    # In the session time zone, DST skips 02:00 to 03:00 on this date.
    df = create_df(
        spark,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [("2020-03-29 01:30:00.6", "2020-03-29 02:30:00.5")],
    )
    result = df.select(
        seconds_between("a", "b"), time_slot_index("b", 30) - time_slot_index("a", 30)
    )
    assert collect_sorted_rows(result) == [(3599, 2)]
