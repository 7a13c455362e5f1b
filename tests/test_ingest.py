"""Test input fetching, archiving and type conversion offline. API keys and responses are synthetic."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.response
from pathlib import Path

import pytest

from brisa.operators.polls import LATEST
from brisa.plans.ingest import records
from brisa.plans.ingest.archive import archive, read_archive
from brisa.schemas import (
    POLLS_SCHEMA,
    RECORDED_RESPONSES_SCHEMA,
    RECORDS_SCHEMA,
    REGISTRY_SCHEMA,
)
from tests.samples import DAY, at_hour, make_df, listed, poll, rows_of


def test_archive_deduplicates_polls_and_reads_only_requested_day_partition(
    spark, warehouse
):
    initial_polls = [poll(1, 1, 1e-9, 'a\n"\\ é'), poll(2, 1, 30, "")]
    late_polls = [poll(3, 1, 2, None, landed_at=at_hour(60))]
    archive(warehouse, LATEST, make_df(spark, initial_polls * 2, POLLS_SCHEMA))
    archive(warehouse, LATEST, make_df(spark, initial_polls + late_polls, POLLS_SCHEMA))
    day_df = read_archive(warehouse, LATEST, DAY)
    assert rows_of(day_df) == rows_of(
        make_df(spark, initial_polls[:1] + late_polls, POLLS_SCHEMA)
    )
    assert all(
        "/latest/" in path and "dt=2024-01-15" in path for path in day_df.inputFiles()
    )
    lines = [
        line
        for path in Path(warehouse.root).rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(json.loads(line)["poll_id"] for line in lines) == [1, 2, 3]


def make_records_df(spark, *bodies):
    return make_df(
        spark,
        [
            {"record_id": record_id, "body": body}
            for record_id, body in enumerate(bodies)
        ],
        RECORDS_SCHEMA,
    )


def test_flattening_maps_keys_differing_in_case_to_separate_columns(spark, warehouse):
    records.write_flattened_records(
        warehouse,
        make_records_df(
            spark,
            '{"pm10": 1, "PM10": 2.5, "a.b": true}',
            '{"a.b": "x", "PM10": 3}',
            "{",
        ),
    )
    flattened_table = records.get_flattened_table(warehouse)
    columns = {
        field.metadata["key"]: (field.name, field.dataType.simpleString())
        for field in flattened_table.schema()
    }
    assert columns == {
        "a.b": ("a.b", "string"),
        "pm10": ("pm10", "bigint"),
        "PM10": ("PM10_2", "double"),
    }
    assert rows_of(flattened_table.read()) == [("true", 1, 2.5), ("x", None, 3.0)]


def test_each_record_is_conformed_or_rejected_exactly_once(spark, warehouse):
    valid_record = {
        "location_id": "07",
        "date": "2024-01-14T21:30:00-03:00",
        "pm25": "-1.5",
        "PM10": "n/d",
    }
    overrides = [{}, {"location_id": 1.0}, {"date": "2024-01-15"}, {"voc": True}]
    batch_df = make_records_df(
        spark, *(json.dumps(valid_record | override) for override in overrides), "{"
    )
    for _ in range(2):
        records.write_conformed_and_rejected(warehouse, batch_df.union(batch_df))
    assert rows_of(
        records.get_conformed_table(warehouse).read(), "location_id", "date", "pm25"
    ) == [(7, at_hour(0), -1.5)]
    assert rows_of(
        records.get_rejected_table(warehouse).read(), "record_id", "reason"
    ) == [
        (1, "invalid_location_id"),
        (2, "invalid_date"),
        (3, "invalid_parameter"),
        (4, "malformed"),
    ]
