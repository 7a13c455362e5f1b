"""Tests for the side outputs of load jobs and their behavior on reruns and failures."""

from __future__ import annotations

from dataclasses import replace

import pytest
from brisa.plans.dashboard.daily_stats import (
    compute_daily_stats,
    get_stats_table,
    update_stats,
)
from brisa.plans.loads.refresh import EmptyBatchError, ignored_parameters, refresh
from brisa.plans.loads.repair import (
    deduplicate_measurements,
    deduplicate_stations,
    get_null_id_stations_table,
)
from brisa.schemas import (
    COUNTRY_NAMES_SCHEMA,
    MEASUREMENTS_SCHEMA,
    PARAMETERS,
    POLLS_SCHEMA,
    REGISTRY_SCHEMA,
    STATIONS_SCHEMA,
)
from brisa.sources.inputs import Landing
from brisa.sources.warehouse import Warehouse
from tests.samples import (
    at_hour,
    make_df,
    listed,
    measurement,
    poll,
    readings_body,
    rows_of,
    station,
    station_body,
)
from tests.stops import InjectedFailure, stop_before_publishing

EXPECTED_REPORT = [
    ("Aurora", None, None, 7.0, None),
    ("Aurora", None, None, 20.0, None),
]


@pytest.fixture
def landing(spark) -> Landing:
    location_polls = [poll(1, 1, 0, station_body(1, country="XA")), poll(2, 2, 0, "{}")]
    latest_polls = [
        poll(1, 1, 2.5, readings_body(pm25=10)),
        poll(2, 1, 4.5, readings_body(pm25=20, no2=0.5, PM10=1)),
        poll(3, 2, 30, readings_body(pm10=30)),
        poll(4, 9, 4, readings_body(pm25=99)),
        *[poll(5, 1, 5, None, status_code=503)] * 2,
    ]
    registry_df = make_df(spark, listed(1, 2), REGISTRY_SCHEMA)
    return Landing(
        registry_df,
        make_df(spark, location_polls, POLLS_SCHEMA),
        make_df(spark, latest_polls, POLLS_SCHEMA),
    )


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    stations = [
        station(1, country="old"),
        station(1, country="older"),
        station(None),
        station(None),
    ]
    measurements = [
        measurement(1, -30, pm25=1.0),
        *[measurement(1, 4, pm25=2.0)] * 2,
        measurement(1, 6, pm25=7.0),
    ]
    warehouse.take_in(
        make_df(spark, stations, STATIONS_SCHEMA),
        make_df(spark, measurements, MEASUREMENTS_SCHEMA),
    )
    return warehouse


def test_refresh_overwrites_measurement_rows_and_schema_but_not_stations(
    stocked, landing
):
    stations_release = stocked.stations.releases.current()
    refresh(stocked, landing)
    assert stocked.measurements.read().columns == [
        "location_id",
        "date",
        "no2",
        "pm10",
        "pm25",
    ]
    assert rows_of(stocked.measurements.read()) == [
        (1, at_hour(4), 0.5, None, 20.0),
        (2, at_hour(30), None, 30.0, None),
    ]
    assert rows_of(ignored_parameters(stocked).read()) == [("PM10", 1)]
    assert stocked.stations.releases.current() == stations_release


def test_refresh_rejects_empty_batch(stocked, landing):
    with pytest.raises(EmptyBatchError):
        refresh(
            stocked,
            replace(landing, latest_polls=landing.latest_polls.filter("poll_id > 3")),
        )
    assert stocked.measurements.read().count() == 4


def test_reset_can_be_retried_after_failure(stocked, landing):
    with stop_before_publishing("skipped_polls/locations"), pytest.raises(
        InjectedFailure
    ):
        refresh(stocked, landing, reset=True, parameters=PARAMETERS)
    refresh(stocked, landing, reset=True, parameters=PARAMETERS)
    assert rows_of(stocked.stations.read(), "location_id", "country") == [(1, "XA")]
    assert (
        stocked.measurements.read().count() == 2
        and stocked.measurements.read().columns == MEASUREMENTS_SCHEMA.names
    )


def test_deduplicate_stations_quarantines_null_ids_exactly_once(stocked):
    with stop_before_publishing("locations"), pytest.raises(InjectedFailure):
        deduplicate_stations(stocked)
    assert stocked.stations.read().count() == 4
    assert rows_of(deduplicate_stations(stocked), "country", "removed") == [
        ("older", 1)
    ]
    assert rows_of(deduplicate_stations(stocked), "country", "removed") == [
        ("older", 0)
    ]
    assert get_null_id_stations_table(stocked).read().count() == 2


def test_deduplicate_measurements_rewrites_only_partitions_with_duplicates(stocked):
    clean_files = stocked.measurements.read(["2024-01-13"]).inputFiles()
    assert rows_of(deduplicate_measurements(stocked), "pm25", "removed") == [
        (1.0, 0),
        (2.0, 1),
        (7.0, 0),
    ]
    deduplicated_release = stocked.measurements.releases.current()
    assert rows_of(deduplicate_measurements(stocked), "removed") == [(0,)] * 3
    assert stocked.measurements.releases.current() == deduplicated_release
    assert stocked.measurements.read(["2024-01-13"]).inputFiles() == clean_files


def test_daily_stats_update_only_partitions_affected_by_upsert(spark, stocked):
    stats_table = get_stats_table(stocked)
    stats_table.overwrite(compute_daily_stats(stocked.measurements.read()))
    unaffected_files = stats_table.read(["2024-01-13"]).inputFiles()
    batch_df = make_df(
        spark,
        [measurement(1, 4, pm25=-1.0), measurement(1, 6), measurement(1, 2, pm1=3.0)],
        MEASUREMENTS_SCHEMA,
    )
    for _ in range(2):
        update_stats(stocked, stocked.measurements.read(), batch_df)
        stocked.measurements.upsert(batch_df)
        assert rows_of(stats_table.read()) == rows_of(
            compute_daily_stats(stocked.measurements.read())
        )
    assert stats_table.days() == ["2024-01-13", "2024-01-14"]
    assert stats_table.read(["2024-01-13"]).inputFiles() == unaffected_files
