"""Helpers for building test rows and tables. All stations, locations and values are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brisa import schemas

DAY = dt.date(2024, 1, 15)
MIDNIGHT = dt.datetime(2024, 1, 15)
KM_PER_DEGREE = 111.19492664455873

TABLE_SCHEMAS = {
    "station_registry": schemas.REGISTRY_SCHEMA,
    "location_payloads": schemas.POLLS_SCHEMA,
    "latest_payloads": schemas.POLLS_SCHEMA,
    "api_responses": schemas.RECORDED_RESPONSES_SCHEMA,
    "measurement_records": schemas.RECORDS_SCHEMA,
    "locations": schemas.STATIONS_SCHEMA,
    "locations_stg": schemas.STATIONS_SCHEMA,
    "aq_measurements": schemas.MEASUREMENTS_SCHEMA,
    "aq_measurements_stg": schemas.MEASUREMENTS_SCHEMA,
    "country_names": schemas.COUNTRY_NAMES_SCHEMA,
}


def at_hour(hours: float) -> dt.datetime:
    """Return the timestamp ``hours`` after the start of the sample day."""
    return MIDNIGHT + dt.timedelta(hours=hours)


def poll(
    poll_id: int, location_id: int, hours: float, body: str | None, **overrides
) -> dict:
    metadata = {
        "poll_id": poll_id,
        "location_id": location_id,
        "fetched_at": at_hour(hours),
        "landed_at": at_hour(hours),
    }
    return {**metadata, "attempts": 1, "status_code": 200, "body": body, **overrides}


def items_body(*items: dict | None) -> str:
    return json.dumps({"results": [{"measurements": items}]})


def readings_body(**values: float | None) -> str:
    return items_body(
        *({"parameter": name, "value": value} for name, value in values.items())
    )


def station_body(location_id: object, **fields) -> str:
    return json.dumps({"results": [{"id": location_id, **fields}]})


def measurement(location_id: int, hours: int, **values: float | None) -> dict:
    return {"location_id": location_id, "date": at_hour(hours), **values}


def station(
    location_id: int | None, east_km: float = 0.0, north_km: float = 0.0, **fields
) -> dict:
    """Build a station row at the given offsets in km from latitude 0, longitude 0."""
    coordinates = {
        "longitude": east_km / KM_PER_DEGREE,
        "latitude": north_km / KM_PER_DEGREE,
    }
    return {"location_id": location_id, **coordinates, **fields}


def listed(*location_ids: int) -> list[dict]:
    return [
        {"label": f"entry {i}", "location_id": location_id}
        for i, location_id in enumerate(location_ids)
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def append_input_file(input_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables and return the directory path. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_input_file(input_dir, name, tables.get(name, []))
    return str(input_dir)
