import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.functions import clock, geo, text
from tests.support import plain_archives
from tests.support.inputs import monday_timestamp


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_parse_service_seconds_is_lenient_and_does_not_wrap(spark):
    valid_times = {
        "00:00:00": 0,
        "8:05:09": 29109,
        " 8:05:09\n": 29109,
        "+08:05:09": 29109,
        "25:30:00": 91800,
    }
    valid_times |= {
        "08:75:00": 33300,
        "01:02:03:x": 3723,
        "-1:00:00": -3600,
        "999999999:0:0": 3599999996400,
    }
    # The malformed times are synthetic.
    invalid_times = [
        None,
        "",
        "tbd",
        "14:02",
        "08:00:00.5",
        "1_0:00:00",
        "1234567890:0:0",
        "٠٨:٠٠:٠٠",
        "\x018:00:00",
    ]
    assert_maps(
        spark, clock.parse_service_seconds, valid_times | dict.fromkeys(invalid_times)
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("0189+- \t.", max_size=3), max_size=4).map(":".join),
        min_size=40,
        max_size=60,
    )
)
def test_parse_service_seconds_matches_reference_parser(spark, texts):
    assert apply_column_function(spark, clock.parse_service_seconds, texts) == [
        plain_archives.parse_time_seconds(value) for value in texts
    ]


def test_utc_functions_ignore_session_time_zone(spark):
    timestamp = F.timestamp_seconds(
        F.lit(monday_timestamp(hours=23, minutes=59, seconds=59.9).timestamp())
    )
    utc_columns = (
        clock.utc_date(timestamp),
        clock.utc_second_of_day(timestamp),
        F.unix_seconds(clock.utc_hour_start(timestamp)),
    )
    assert spark.range(1).select(*utc_columns).first() == (
        monday_timestamp().date(),
        86399,
        monday_timestamp(hours=23).timestamp(),
    )


def test_parse_as_returns_null_for_invalid_numeric_formats(spark):
    int_cases = {" +7 ": 7, "-007": -7, "1.0": None, "1e2": None, "1234567890": None}
    assert_maps(spark, lambda value: text.parse_as(value, "int"), int_cases)
    double_cases = {
        " -.5 ": -0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "40,7": None,
        "NaN": None,
        "inf": None,
        "1d": None,
    }
    assert_maps(spark, lambda value: text.parse_as(value, "double"), double_cases)


@pytest.mark.parametrize(
    ("start", "end", "metres"),
    [
        ((40.8, -73.95), (40.8, -73.95), 0),
        ((40.8, -73.95), (40.79, -73.95), 1111.949),
        ((0.0, 179.995), (0.0, -179.995), 1111.949),
        ((30.0, 10.0), (-30.0, -170.0), math.pi * 6_371_000),
        ((None, 1.0), (1.0, 1.0), None),
        ((math.nan, 1.0), (1.0, 1.0), None),
        ((1.0, 1.0), (1.0, -math.inf), None),
    ],
)
def test_haversine_distance_and_travel_time_estimate(spark, start, end, metres):
    distance = geo.haversine_distance_m(
        *[
            geo.make_position(*[F.lit(x).cast("double") for x in point])
            for point in (start, end)
        ]
    )
    row = spark.range(1).select(distance, geo.straight_line_seconds(distance)).first()
    assert tuple(row) == pytest.approx((metres, (metres or 0) / 10))
