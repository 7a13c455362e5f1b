from __future__ import annotations

import datetime as dt
from pathlib import Path
from unittest import mock
from brisa.plans.reports.daily import label_readings_by_country, report
from brisa.schemas import COUNTRY_NAMES_SCHEMA, MEASUREMENTS_SCHEMA, STATIONS_SCHEMA
from tests.samples import DAY, at_hour, make_df, measurement, rows_of, station


def make_report_inputs(spark, measurements):
    stations = [
        station(location_id, country="XA")
        for location_id in {row["location_id"] for row in measurements}
    ]
    country_names_df = make_df(
        spark, [{"code": "XA", "name": "Peñón & Sur"}], COUNTRY_NAMES_SCHEMA
    )
    return (
        make_df(spark, measurements, MEASUREMENTS_SCHEMA),
        make_df(spark, stations, STATIONS_SCHEMA),
        country_names_df,
    )


def readings(spark, count, hour=5):
    return label_readings_by_country(
        *make_report_inputs(
            spark, [measurement(i, hour, pm25=float(i)) for i in range(count)]
        )
    )


def line(pm25: int) -> str:
    return f"<tr><td>Peñón &amp; Sur</td><td>None</td><td>None</td><td>{pm25}.0</td><td>None</td></tr>"


def written(documents, day) -> list[str]:
    part_files = sorted(Path(documents.folder(day)).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).splitlines()


def test_report_covers_local_day_and_defaults_to_today(spark):
    inputs = make_report_inputs(
        spark, [measurement(1, hour) for hour in (2, 3, 26, 27)]
    )
    with mock.patch("brisa.plans.reports.daily.today", return_value=DAY):
        assert rows_of(report(*inputs), "date") == [(at_hour(3),), (at_hour(26),)]
    assert rows_of(report(*inputs, DAY, "UTC"), "date") == [
        (at_hour(2),),
        (at_hour(3),),
    ]
