"""Test jobs against hand-computed results, using small synthetic inputs that cover boundary conditions."""

from __future__ import annotations

import datetime as dt

import pytest

from brisa.catalog import discover_entry_points
from tests.samples import (
    DAY,
    at_hour,
    items_body,
    listed,
    measurement,
    poll,
    readings_body,
    rows_of,
    station,
    station_body,
    write_tables,
)

JOBS = discover_entry_points()
DAY_BEFORE = DAY - dt.timedelta(days=1)
DAY_AFTER = DAY + dt.timedelta(days=1)
VALID_BODY = readings_body(pm25=1)
COUNTRY_NAME_ROWS = [{"code": "XA", "name": "Aurora"}]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: rows_of(
        JOBS[job](spark, write_tables(tmp_path, **tables))
    )


def make_hourly_series(
    location_id: int, values, first_hour: int = 3, parameter: str = "pm25"
) -> list[dict]:
    """Build one measurement row per hour. Hour 3 (UTC) is local midnight on the sample day."""
    return [
        measurement(location_id, hour, **{parameter: value})
        for hour, value in enumerate(values, first_hour)
    ]


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_readings_preserve_positions_and_flag_last_per_parameter(run):
    first_item = {"parameter": "pm25", "value": 1, "unit": "u"}
    body = items_body(
        first_item, None, {"value": 2}, {"parameter": ""}, {"parameter": "pm25"}
    )
    assert run(
        "readings_long",
        latest_payloads=[poll(7, 1, 0, body)] * 2
        + [poll(8, 1, 0, VALID_BODY, status_code=500)],
    ) == [
        (7, 0, 1, at_hour(0), "pm25", 1.0, "u", False),
        (7, 3, 1, at_hour(0), "", None, None, True),
        (7, 4, 1, at_hour(0), "pm25", None, None, True),
    ]


def test_parameter_drift_distinguishes_null_and_empty_units(run):
    first_body = items_body(
        {"parameter": "pm25"},
        {"parameter": "pm25", "value": 1},
        {"parameter": "PM25", "value": 1},
    )
    second_body = items_body(
        {"parameter": "pm25", "value": 2}, {"parameter": "pm25", "value": 2, "unit": ""}
    )
    assert run(
        "parameter_drift",
        latest_payloads=[poll(1, 1, 0, first_body)] * 2 + [poll(2, 2, 5, second_body)],
    ) == [
        ("PM25", None, False, 1, 0, 1, at_hour(0), at_hour(0)),
        ("pm25", None, True, 3, 1, 2, at_hour(0), at_hour(5)),
        ("pm25", "", True, 1, 0, 1, at_hour(5), at_hour(5)),
    ]


def test_reverting_station_name_creates_new_version(run):
    names = [
        (1, 0, "a"),
        (2, 1, "a"),
        (3, 2, "lost the tie"),
        (4, 2, "A"),
        (5, 3, "a"),
        (6, 4, "x" * 101),
    ]
    polls = [poll(i, 9, hour, station_body(1, name=name)) for i, hour, name in names]
    actual = run("station_history", location_payloads=polls)
    assert [(*row[:3], *row[-3:]) for row in actual] == [
        (1, 1, "a", at_hour(0), at_hour(2), 2),
        (1, 2, "A", at_hour(2), at_hour(3), 1),
        (1, 3, "a", at_hour(3), None, 1),
    ]


def test_as_of_join_includes_version_start_time(run):
    cities = [(1, 2, "lost the tie"), (2, 2, "old"), (3, 4, "new")]
    actual = run(
        "polls_with_station_as_of",
        location_payloads=[
            poll(i, 9, hour, station_body(1, city=city)) for i, hour, city in cities
        ],
        latest_payloads=[
            poll(i, 1, hour, VALID_BODY) for i, hour in enumerate((1.999, 2, 3.999, 4))
        ],
    )
    assert [(row[0], row[4], row[6]) for row in actual] == [
        (0, None, None),
        (1, at_hour(2), "old"),
        (2, at_hour(2), "old"),
        (3, at_hour(4), "new"),
    ]


def test_merge_key_is_unchanged_only_when_rows_and_counts_match(run):
    existing = [measurement(1, 0), *[measurement(2, 0, pm25=1.0)] * 2]
    existing += [measurement(3, 0, pm1=1.0), measurement(3, 0, voc=1.0, pm25=1.0)]
    staged = [
        measurement(1, 0),
        measurement(2, 0, pm25=1.0),
        measurement(3, 0, pm25=2.0),
        measurement(4, 0),
    ]
    assert run(
        "merge_change_log", aq_measurements=existing, aq_measurements_stg=staged
    ) == [
        (1, at_hour(0), "unchanged", 1, 1, 0),
        (2, at_hour(0), "replace", 1, 2, 0),
        (3, at_hour(0), "replace", 1, 2, 2),
        (4, at_hour(0), "insert", 1, 0, 0),
    ]


def test_day_grain_report_takes_all_values_from_last_poll_of_day(run):
    polls = [
        poll(1, 1, 0, readings_body(pm1=5)),
        poll(2, 1, 23.99, VALID_BODY),
        poll(3, 1, 24, readings_body(pm25=9)),
    ]
    actual = run(
        "day_grain_report",
        station_registry=listed(1, 2, 3),
        latest_payloads=[*polls, poll(4, 2, 0, VALID_BODY), poll(5, 3, 0, VALID_BODY)],
        locations=[
            station(1, country="ZZ"),
            station(1, country="XA", last_updated=at_hour(0)),
            station(2, country="xa"),
        ],
        country_names=COUNTRY_NAME_ROWS,
    )
    assert actual == [
        (1, "Aurora", None, None, 1.0, None),
        (2, "xa", None, None, 1.0, None),
    ]


def test_reconciliation_matches_station_when_any_row_is_equal(run):
    actual = run(
        "reconcile_polls",
        station_registry=listed(1, 2, 3),
        latest_payloads=[
            *(poll(i, i, 0.5, VALID_BODY) for i in (1, 2, 3, 4)),
            poll(5, 1, 1, VALID_BODY),
        ],
        aq_measurements=[
            measurement(1, 0, pm25=1.0),
            measurement(1, 0),
            measurement(2, 0, pm25=1.0, voc=0.0),
            measurement(4, 0, pm25=1.0),
            measurement(1, 2),
        ],
    )
    assert actual == [(at_hour(0), 1, 1, 1, 1)]


def test_column_profile_uses_lower_median_and_includes_fault_codes(run):
    actual = run(
        "daily_column_profile",
        aq_measurements=make_hourly_series(1, [9.0, -999.0, 2.0, 5.0])
        + make_hourly_series(2, [None]),
    )
    assert len(actual) == 13 and (DAY, "pm25", 5, 1, 1, 1, -999.0, 2.0, 9.0) in actual
    assert (DAY, "voc", 5, 5, 0, 0, None, None, None) in actual


def test_reading_exactly_three_hours_old_is_not_stale(run):
    def make_poll_with_timestamps(poll_id: int, location_id: int, *times: str) -> dict:
        return poll(
            poll_id,
            location_id,
            6,
            items_body(*({"lastUpdated": f"2024-01-15T{time}"} for time in times)),
        )

    polls = [
        make_poll_with_timestamps(1, 1, "00:00:00-03:00", "01:00:00"),
        make_poll_with_timestamps(2, 1, "02:59:59.999999Z"),
    ]
    polls += [
        make_poll_with_timestamps(3, 2, "25:00:00"),
        make_poll_with_timestamps(4, 3, "06:00:00.5"),
    ]
    assert run("stale_sensors", latest_payloads=polls) == [
        (1, DAY, 2, 0, 1, 10_800),
        (2, DAY, 1, 1, 0, None),
        (3, DAY, 1, 0, 0, -1),
    ]


def test_failure_streak_requires_three_consecutive_failures(run):
    responses = [
        (200, "{"),
        (500, VALID_BODY),
        (200, VALID_BODY),
        (None, None),
        (200, "{}"),
        (503, ""),
        (200, VALID_BODY),
    ]
    responses += [(200, None)] * 3
    polls = [
        poll(i, 1, i, body, status_code=status)
        for i, (status, body) in enumerate(responses)
    ]
    assert run("failure_streaks", latest_payloads=polls + polls[:1]) == [
        (3, 1, at_hour(3), at_hour(5), 3, 2, at_hour(6)),
        (7, 1, at_hour(7), at_hour(9), 3, 0, None),
    ]


def test_reporting_gaps_use_smaller_interval_when_modes_tie(run):
    rows = [measurement(1, hour) for hour in (0, 0, 2, 4, 7, 10)] + [measurement(2, 0)]
    assert run("reporting_gaps", aq_measurements=rows) == [
        (1, at_hour(4), at_hour(7), 3, 2),
        (1, at_hour(7), at_hour(10), 3, 2),
    ]


def test_six_identical_values_flag_stuck_sensor_across_gap(run):
    rows = make_hourly_series(1, [0.0, 0.0, 0.0, None, 0.0, 0.0, 0.0, *[7.0] * 5]) + [
        measurement(1, 3, pm25=-1.0)
    ]
    assert run("stuck_sensors", aq_measurements=rows) == [
        (1, "pm25", at_hour(3), at_hour(9), 0.0, 6)
    ]


def test_score_of_exactly_ten_is_not_an_outlier(run):
    values = [30.5, 30.0, 9.5, *[19.0, 20.0, 21.0] * 7]
    assert run(
        "outlier_readings",
        aq_measurements=make_hourly_series(1, values)
        + make_hourly_series(2, [*values[:23], -1.0]),
    ) == [
        (1, "pm25", at_hour(3), 30.5, 20.0, 1.0, 10.5),
        (1, "pm25", at_hour(5), 9.5, 20.0, 1.0, -10.5),
    ]


def test_weather_conversion_uses_most_frequent_unit_per_station(run):
    def make_poll_with_unit(poll_id: int, unit: str) -> dict:
        items = {"parameter": "temperature", "unit": unit}, {
            "parameter": "pressure",
            "unit": "Pa",
        }
        return poll(poll_id, 1, poll_id, items_body(*items))

    rows = [
        measurement(1, 0, temperature=50.0, pressure=101_300.0),
        measurement(1, 1, temperature=-999.0),
    ]
    rows += [measurement(2, 0, temperature=9.0)]
    polls = [
        make_poll_with_unit(1, " F"),
        make_poll_with_unit(2, "f"),
        make_poll_with_unit(3, "c"),
    ]
    assert run(
        "weather_in_standard_units", aq_measurements=rows, latest_payloads=polls
    ) == [
        (1, at_hour(0), 10.0, "f", 1_013.0, "pa"),
        (1, at_hour(1), None, "f", None, "pa"),
        (2, at_hour(0), None, None, None, None),
    ]


def test_rollup_distinguishes_null_city_or_country_from_totals(run):
    rows = [*make_hourly_series(1, [10.0, 40.0]), measurement(1, 3, pm25=30.0)]
    rows += (
        make_hourly_series(2, [6.0, -1.0])
        + make_hourly_series(3, [3.0])
        + make_hourly_series(4, [99.0])
    )
    stations = [
        station(1, country="XA", city="Alba"),
        station(2, country="XA"),
        station(3),
    ]
    assert run("regional_daily_rollup", aq_measurements=rows, locations=stations) == [
        (DAY, "all", None, None, 3, 13.0, 30.0),
        (DAY, "city", None, None, 1, 3.0, 3.0),
        (DAY, "city", "XA", None, 1, 6.0, 6.0),
        (DAY, "city", "XA", "Alba", 1, 30.0, 30.0),
        (DAY, "country", None, None, 1, 3.0, 3.0),
        (DAY, "country", "XA", None, 2, 18.0, 30.0),
    ]


def test_grid_floors_cell_indices_and_weights_stations_equally(run):
    coordinates = [
        (1, -0.01, 0.25),
        (2, -0.25, 0.49),
        (3, 180.0, -90.0),
        (4, 180.01, 0.0),
    ]
    stations = [
        station(location_id, longitude=lon, latitude=lat)
        for location_id, lon, lat in coordinates
    ]
    rows = [
        *make_hourly_series(1, [10.0] * 3),
        *make_hourly_series(2, [20.0]),
        *make_hourly_series(3, [5.0], first_hour=2),
        *make_hourly_series(4, [1.0]),
    ]
    assert run("map_grid_daily", aq_measurements=rows, locations=stations) == [
        (DAY_BEFORE, 720, -360, 1, 5.0, 5.0),
        (DAY, -1, 1, 2, 15.0, 20.0),
    ]


def test_top_ten_ranking_breaks_ties_by_lowest_location_id(run):
    rows = [
        row
        for i in range(12)
        for row in make_hourly_series(i, [1.0, 50.0 + (i == 10), 50.0])
    ]
    stations = [station(i, country="XA" if i < 11 else None) for i in range(12)]
    assert run(
        "worst_stations_daily",
        aq_measurements=rows,
        locations=stations,
        country_names=COUNTRY_NAME_ROWS,
    ) == [
        (DAY, None, 1, 11, None, 50.0, at_hour(4)),
        (DAY, "Aurora", 1, 10, None, 51.0, at_hour(4)),
        *((DAY, "Aurora", i + 2, i, None, 50.0, at_hour(4)) for i in range(9)),
    ]


def test_rolling_window_covers_current_and_23_preceding_clock_hours(run):
    rows = [measurement(1, 0, pm25=10.0), measurement(1, 0, pm25=20.0)]
    rows += [measurement(1, 23, pm25=5.0, pm10=-1.0), measurement(1, 24)]
    assert run("rolling_24h_particulates", aq_measurements=rows) == [
        (1, at_hour(0), 1, 15.0, 0, None),
        (1, at_hour(23), 2, 10.0, 0, None),
        (1, at_hour(24), 1, 5.0, 0, None),
    ]


def test_weekend_ends_at_local_midnight(run):
    rows = [
        *[measurement(1, 2, pm25=30.0)] * 3,
        measurement(1, 3, pm25=10.0),
        measurement(1, 27, pm25=20.0),
    ]
    rows += [measurement(2, 3, pm25=0.0)]
    assert run("hour_of_day_profile", aq_measurements=rows) == [
        (1, False, 0, 2, 15.0, 0.75),
        (1, True, 23, 1, 30.0, 1.5),
        (2, False, 0, 1, 0.0, None),
    ]


def test_pollution_episode_spans_midnight_and_ends_at_exactly_35(run):
    rows = make_hourly_series(
        1, [36.0, 36.0, 35.0, 35.1, 80.0, 80.0, None, 90.0, 90.0], first_hour=-5
    )
    rows += [measurement(1, 5, pm25=90.0)]
    assert run("pollution_episodes", aq_measurements=rows) == [
        (1, at_hour(-2), at_hour(0), 3, 80.0, at_hour(-1))
    ]


def test_interpolates_three_hour_gap_but_not_four_hour_gap(run):
    rows = [
        measurement(1, hour, pm25=value)
        for hour, value in ((-1, None), (0, 0.0), (2, -1.0), (4, 8.0), (9, 1.0))
    ]
    assert run("hourly_series_filled", aq_measurements=rows) == [
        (1, at_hour(0), 0.0, "observed"),
        *((1, at_hour(hour), 2.0 * hour, "interpolated") for hour in (1, 2, 3)),
        (1, at_hour(4), 8.0, "observed"),
        *((1, at_hour(hour), None, "missing") for hour in (5, 6, 7, 8)),
        (1, at_hour(9), 1.0, "observed"),
    ]


def test_daily_exceedance_requires_18_hours_and_mean_above_guideline(run):
    rows = (
        make_hourly_series(1, [15.0] * 18)
        + make_hourly_series(1, [16.0] * 18, first_hour=27)
        + make_hourly_series(1, [99.0] * 17, first_hour=51)
    )
    assert run("guideline_exceedances", aq_measurements=rows) == [
        (1, "pm25", 15.0, 3, 2, 1, 16.0)
    ]


def test_aqi_weights_recent_hours_and_extrapolates_past_last_breakpoint(run):
    rows = (
        make_hourly_series(1, [3.0, 12.0, None, None])
        + make_hourly_series(2, [704.0, 704.0], parameter="pm10")
        + make_hourly_series(3, [0.0, 0.0])
    )
    assert [
        row
        for row in run("air_quality_index", aq_measurements=rows)
        if row[1] > at_hour(3)
    ] == approx_rows(
        [
            (1, at_hour(4), 9.0, None, 50.0),
            (1, at_hour(5), 9.0, None, 50.0),
            (1, at_hour(6), None, None, None),
            (2, at_hour(4), None, 704.0, 500 + 100 * 200 / 180),
            (3, at_hour(4), 0.0, None, 0.0),
        ]
    )
