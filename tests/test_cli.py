from __future__ import annotations

from pathlib import Path

import pytest

from brisa.cli import main
from tests.samples import (
    append_input_file,
    listed,
    measurement,
    poll,
    readings_body,
    rows_of,
    station,
    station_body,
    write_tables,
)


@pytest.fixture
def folder(tmp_path) -> str:
    bodies = {
        "locations": station_body(1, country="XA"),
        "latest": readings_body(pm25=77),
    }
    return write_tables(
        tmp_path / "in",
        station_registry=listed(1),
        location_payloads=[poll(1, 1, 0, bodies["locations"])],
        latest_payloads=[poll(1, 1, 5, readings_body(pm25=12.5, no2=1))],
        api_responses=[
            {
                "location_id": 1,
                "endpoint": endpoint,
                "attempt": 1,
                "status_code": 200,
                "body": body,
            }
            for endpoint, body in bodies.items()
        ],
        locations=[station(1), station(1)],
        aq_measurements=[measurement(1, 6, pm25=3.0)] * 2,
        country_names=[{"code": "XA", "name": "Aurora"}],
    )


@pytest.fixture
def brisa(spark, folder, warehouse, capsys):
    def run(command: str) -> str:
        main(
            command.format(
                both=f"--input {folder} --warehouse {warehouse.root}"
            ).split(),
            spark,
        )
        return capsys.readouterr().out.strip()

    return run


def document(report_dir: str) -> str:
    return "".join(part.read_text() for part in sorted(Path(report_dir).glob("part-*")))


def test_daily_run_fetches_data_and_writes_todays_report(brisa):
    report_dir = brisa(
        "daily-run {both} --base-url https://aire.example/v2 --recorded --grain day --zone UTC"
    )
    assert "<tr><td>Aurora</td><td>None</td><td>None</td><td>77.0</td>" in document(
        report_dir
    )


def test_existing_tables_are_imported_repaired_loaded_and_reported(brisa, warehouse):
    brisa("take-in {both}")
    brisa(f"repair --warehouse {warehouse.root}")
    brisa("archive {both}")
    brisa("load-stations {both} --replay-day 2024-01-15")
    assert brisa("backfill {both}") == "1 rows inserted"
    brisa("load-measurements {both} --widen")
    assert rows_of(warehouse.measurements.read(), "pm25", "no2") == [
        (3.0, None),
        (12.5, 1.0),
    ]
    assert document(brisa("report {both} --day 2024-01-15")).count("Aurora") == 2


def test_refresh_resets_only_with_reset_flag(brisa, warehouse):
    brisa("refresh {both}")
    assert warehouse.stations.read().isEmpty()
    brisa("refresh {both} --reset")
    assert warehouse.stations.read().count() == 1
    list_command = f"folders aq_measurements --warehouse {warehouse.root}"
    assert "/00000003-" in brisa(list_command) and "/00000001-" in brisa(
        f"{list_command} --superseded"
    )


def test_stream_stops_after_processing_available_data(brisa, warehouse):
    brisa("stream load_stations {both}")
    assert rows_of(warehouse.stations.read(), "country") == [("XA",)]


def test_runs_job_by_name(spark, brisa, folder, tmp_path):
    assert "12.5" in brisa(f"preview --input {folder}")
    brisa(f"run registry_coverage --input {folder} --output {tmp_path}/result")
    assert rows_of(spark.read.parquet(f"{tmp_path}/result"), "finding") == [
        ("repeated_station",)
    ]


def test_jobs_read_loaded_data_when_input_dir_is_warehouse(brisa, folder):
    assert "12.5" not in brisa(f"run current_conditions --input {folder}")
    brisa(f"refresh --input {folder} --warehouse {folder}")
    assert "12.5" in brisa(f"run current_conditions --input {folder}")


def test_day_grain_warehouse_reports_requested_day_and_rejects_hourly_jobs(
    brisa, folder
):
    append_input_file(
        folder, "latest_payloads", [poll(2, 1, 30, readings_body(pm25=99.5))]
    )
    brisa(f"load-measurements --input {folder} --warehouse {folder} --grain day")
    output = brisa(f"run daily_report --input {folder}")
    assert "12.5" in output and "99.5" not in output
    with pytest.raises(ValueError, match="needs hours"):
        brisa(f"run map_grid_daily --input {folder}")


def test_export_requires_jdbc_url(brisa, warehouse):
    with pytest.raises(SystemExit, match="spark.brisa.jdbc.url"):
        brisa(f"export --warehouse {warehouse.root}")
