"""Schemas of the input and warehouse tables. All timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# The parameter columns of the measurement table, in table order.
PARAMETERS = (
    "temperature",
    "pressure",
    "humidity",
    "voc",
    "um025",
    "um003",
    "um005",
    "um050",
    "um100",
    "pm1",
    "pm10",
    "um010",
    "pm25",
)
# The parameters of the daily report, in report order.
REPORT_PARAMETERS = ("humidity", "pm10", "pm25", "pm1")
PARTICULATES = ("pm10", "pm25", "pm1")

# Maximum length, in characters, of a name, country, city or sensor type in the station table.
MAX_TEXT_LENGTH = 100

# Sensor type values as returned by the API.
LOW_COST = "low-cost sensor"
REFERENCE_GRADE = "reference grade"

STATION_KEY = ("location_id",)
MEASUREMENT_KEY = ("location_id", "date")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


def build_double_schema(names: Iterable[str]) -> StructType:
    """Build a schema with one double column per name."""
    return StructType([StructField(name, DOUBLE) for name in names])


REGISTRY_SCHEMA = build_schema(label=TEXT, location_id=BIGINT)
COUNTRY_NAMES_SCHEMA = build_schema(code=TEXT, name=TEXT)
RECORDS_SCHEMA = build_schema(record_id=BIGINT, body=TEXT)
RECORDED_RESPONSES_SCHEMA = build_schema(
    location_id=BIGINT, endpoint=TEXT, attempt=INT, status_code=INT, body=TEXT
)

POLL_HEADER_SCHEMA = build_schema(
    poll_id=BIGINT, location_id=BIGINT, fetched_at=TIMESTAMP
)
POLLS_SCHEMA = build_schema(
    POLL_HEADER_SCHEMA, landed_at=TIMESTAMP, attempts=INT, status_code=INT, body=TEXT
)
SKIPPED_POLLS_SCHEMA = build_schema(
    endpoint=TEXT,
    poll_id=BIGINT,
    location_id=BIGINT,
    label=TEXT,
    fetched_at=TIMESTAMP,
    status_code=INT,
    reason=TEXT,
    body=TEXT,
)

STATIONS_SCHEMA = build_schema(
    location_id=BIGINT,
    name=TEXT,
    country=TEXT,
    city=TEXT,
    sensor_type=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    last_updated=TIMESTAMP,
)
MEASUREMENTS_SCHEMA = build_schema(
    build_schema(location_id=BIGINT, date=TIMESTAMP), build_double_schema(PARAMETERS)
)
DAILY_MEASUREMENTS_SCHEMA = build_schema(
    build_schema(location_id=BIGINT, date=DATE), build_double_schema(PARAMETERS)
)
