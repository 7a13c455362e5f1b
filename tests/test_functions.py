from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from brisa.functions import times
from brisa.schemas import TEXT, TIMESTAMP, build_schema
from tests.awkward import INVALID_TIMESTAMPS
from tests.samples import make_df


def evaluate(spark, column_fn, values, data_type):
    df = make_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def count_significant_digits(number: str) -> int:
    return len(Decimal(number).normalize().as_tuple().digits)


def test_parse_time_normalizes_timestamps_to_utc(spark):
    cases = {
        "2023-01-01T20:00:00-03:00": dt.datetime(2023, 1, 1, 23),
        "2024-01-15T00:10:00.25+05:30": dt.datetime(2024, 1, 14, 18, 40, 0, 250_000),
        "2024-03-10T02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.999999Z": dt.datetime(2024, 2, 29, 23, 59, 59, 999_999),
    }
    assert evaluate(spark, times.parse_time, cases, TEXT) == list(cases.values())


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    assert set(
        evaluate(
            spark,
            times.parse_time,
            [*INVALID_TIMESTAMPS, "0000-01-01T00:00:00", None],
            TEXT,
        )
    ) == {None}


def test_hour_of_preserves_hour_in_session_timezone_dst_gap(spark):
    assert evaluate(
        spark, times.hour_of, [dt.datetime(2024, 3, 10, 2, 30)], TIMESTAMP
    ) == [dt.datetime(2024, 3, 10, 2)]


@pytest.mark.parametrize(
    ("zone", "day", "length"),
    [
        (times.LOCAL_ZONE, dt.date(2024, 1, 15), 24),
        ("America/Santiago", dt.date(2024, 9, 8), 23),
        ("Europe/Madrid", dt.date(2024, 10, 27), 25),
        ("Asia/Kathmandu", dt.date(2024, 1, 1), 24),
    ],
)
def test_local_day_matches_utc_day_bounds(spark, zone, day, length):
    start, end = times.utc_day_bounds(day, zone)
    epsilon = dt.timedelta(microseconds=1)
    local_days = evaluate(
        spark,
        lambda ts: times.local_day(ts, zone),
        [start - epsilon, start, end - epsilon, end],
        TIMESTAMP,
    )
    assert [(local_day - day).days for local_day in local_days] == [-1, 0, 0, 1]
    assert end - start == dt.timedelta(hours=length)
