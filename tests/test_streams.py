"""Streaming output must not depend on arrival order, batch boundaries, restarts or checkpoint loss."""

from __future__ import annotations
from random import Random

import pytest
from brisa.operators.polls import LATEST
from brisa.schemas import POLLS_SCHEMA
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.alerts import Pm25Alerts
from brisa.streaming.health import UptimeSessions
from brisa.streaming.loads import MeasurementLoad
from brisa.streaming.observations import SensorObservations
from brisa.streaming.snapshots import DailySnapshot, HourlySnapshot
from tests.awkward import generate_edge_case_tables
from tests.samples import (
    at_hour,
    make_df,
    items_body,
    append_input_file,
    listed,
    poll,
    readings_body,
    rows_of,
    write_tables,
)


def make_pm25_poll(
    poll_id: int, hours: float, pm25: float = 1.0, location_id: int = 1, **kwargs
) -> dict:
    return poll(poll_id, location_id, hours, readings_body(pm25=pm25), **kwargs)


def run_job_out_of_order(spark, job_class, base_dir):
    """Run a job on the latest third of the polls, then a random half, then all of them, restarting each time."""
    tables = generate_edge_case_tables(seed=11)
    table_name = (
        "latest_payloads" if job_class.endpoint == LATEST else "location_payloads"
    )
    polls = sorted(tables.pop(table_name), key=lambda row: row["fetched_at"])
    inputs = Inputs(spark, write_tables(base_dir / "in", **tables))
    warehouse = Warehouse(spark, str(base_dir / "out"))
    warehouse.take_in(inputs.stations(), inputs.measurements())
    for batch in (
        polls[-len(polls) // 3 :],
        Random(3).sample(polls, len(polls) // 2),
        polls,
    ):
        append_input_file(inputs.folder, table_name, batch)
        result_df = job_class(warehouse, inputs).drain()
    return result_df.toArrow(), inputs.folder


def test_late_readings_split_and_backdate_alerts(spark, warehouse):
    job = Pm25Alerts(warehouse, None)

    def process_batch(*polls):
        job.process(make_df(spark, list(polls), POLLS_SCHEMA))
        return rows_of(
            job.table.read(), "opening_poll_id", "closed_at", "readings", "peak_pm25"
        )

    other_station_alert = (9, None, 1, 99.0)
    assert process_batch(
        make_pm25_poll(2, 0, 60),
        make_pm25_poll(4, 30, 40),
        make_pm25_poll(6, 60, 70),
        make_pm25_poll(9, 0, 99, location_id=2),
    ) == [
        (2, None, 3, 70.0),
        other_station_alert,
    ]
    assert process_batch(make_pm25_poll(5, 60, 10)) == [
        (2, at_hour(60), 2, 60.0),
        (6, None, 1, 70.0),
        other_station_alert,
    ]
    assert process_batch(make_pm25_poll(7, 90, 35), make_pm25_poll(8, 120, 34.9)) == [
        (2, at_hour(60), 2, 60.0),
        (6, at_hour(120), 2, 70.0),
        other_station_alert,
    ]
    assert process_batch(make_pm25_poll(1, -30, 80)) == [
        (1, at_hour(60), 3, 80.0),
        (6, at_hour(120), 2, 70.0),
        other_station_alert,
    ]


def test_late_poll_merges_sessions_across_midnight(spark, warehouse):
    job = UptimeSessions(warehouse, None)
    job.process(
        make_df(
            spark,
            [make_pm25_poll(1, -60), make_pm25_poll(2, -2), make_pm25_poll(3, 4)],
            POLLS_SCHEMA,
        )
    )
    closed_session_files = job.table.read(["2024-01-12"]).inputFiles()
    job.process(make_df(spark, [make_pm25_poll(4, 1)], POLLS_SCHEMA))
    assert rows_of(job.table.read()) == [
        (1, at_hour(-60), at_hour(-60), 1),
        (1, at_hour(-2), at_hour(4), 3),
    ]
    assert job.table.read(["2024-01-12"]).inputFiles() == closed_session_files


def test_poll_arriving_after_daily_cutoff_is_routed_to_late_polls(spark, warehouse):
    job = DailySnapshot(warehouse, None)
    job.process(
        make_df(
            spark,
            [
                make_pm25_poll(1, 1, 1.0, landed_at=at_hour(25.999)),
                make_pm25_poll(2, 2, 2.0, landed_at=at_hour(26)),
            ],
            POLLS_SCHEMA,
        )
    )
    assert rows_of(job.table.read(), "polls", "pm25") == [(1, 1.0)]
    assert rows_of(job.late_polls.read(), "poll_id") == [(2,)]


def test_hourly_snapshot_accepts_arbitrarily_late_polls(spark, tmp_path, warehouse):
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path / "in",
            latest_payloads=[make_pm25_poll(1, 0.5, 1.0), make_pm25_poll(2, 60.5, 2.0)],
        ),
    )
    append_input_file(inputs.folder, "latest_payloads", [make_pm25_poll(3, 100, 3.0)])
    HourlySnapshot(warehouse, inputs).drain()
    append_input_file(
        inputs.folder,
        "latest_payloads",
        [
            make_pm25_poll(4, 0.9, 4.0),
            make_pm25_poll(5, 60.1, 5.0),
            make_pm25_poll(6, 61, 6.0),
        ],
    )
    assert rows_of(HourlySnapshot(warehouse, inputs).drain(), "date", "pm25") == [
        (at_hour(0), 4.0),
        (at_hour(60), 2.0),
        (at_hour(61), 6.0),
        (at_hour(100), 3.0),
    ]


@pytest.mark.parametrize(
    "job_class", [MeasurementLoad, HourlySnapshot, SensorObservations]
)
def test_batch_rewrites_only_affected_hourly_partitions(
    spark, tmp_path, warehouse, job_class
):
    def make_observation_poll(poll_id: int, hour: int, value: float) -> dict:
        item = {
            "parameter": "pm25",
            "value": value,
            "lastUpdated": at_hour(hour).isoformat(),
        }
        return poll(poll_id, 1, hour + poll_id / 100, items_body(item))

    job = job_class(
        warehouse,
        Inputs(spark, write_tables(tmp_path / "in", station_registry=listed(1))),
    )
    job.process(
        make_df(
            spark,
            [
                make_observation_poll(1, 1, 1.0),
                make_observation_poll(2, 10, 2.0),
                make_observation_poll(3, 11, 3.0),
            ],
            POLLS_SCHEMA,
        )
    )
    tables = (
        [job.table, warehouse.winners(job.table)]
        if job_class is MeasurementLoad
        else [job.table]
    )
    files_before = [set(table.read().inputFiles()) for table in tables]
    job.process(make_df(spark, [make_observation_poll(4, 1, 4.0)], POLLS_SCHEMA))
    for table, files in zip(tables, files_before):
        assert len(files) == 3 and len(files & set(table.read().inputFiles())) == 2
    assert rows_of(
        job.table.read(), "value" if job_class is SensorObservations else "pm25"
    ) == [(2.0,), (3.0,), (4.0,)]


def test_in_order_reading_extends_open_alert_without_scanning_history(
    spark, warehouse, monkeypatch
):
    job = Pm25Alerts(warehouse, None)
    original_read = Table.read
    ledger_files = []

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        ledger_files.extend(df.inputFiles() if table.path == job.ledger.path else [])
        return df

    job.process(
        make_df(
            spark,
            [make_pm25_poll(1, -200, 60), make_pm25_poll(2, -100, 90)],
            POLLS_SCHEMA,
        )
    )
    monkeypatch.setattr(Table, "read", read_spy)
    job.process(make_df(spark, [make_pm25_poll(3, 1, 40)], POLLS_SCHEMA))
    assert rows_of(
        job.table.read(), "opened_at", "closed_at", "readings", "peak_pm25"
    ) == [(at_hour(-200), None, 3, 90.0)]
    assert ledger_files and all("dt=2024-01-15" in path for path in ledger_files)
