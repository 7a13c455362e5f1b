"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brisa import schemas
from brisa.operators.polls import LATEST, LOCATIONS
from brisa.operators.shapes import conform_to_schema
from brisa.sources.tables import Table

_POLL_TABLES = {LOCATIONS: "location_payloads", LATEST: "latest_payloads"}


@dataclass(frozen=True)
class Landing:
    """Inputs to a full load: the station registry and the raw polls from both endpoints."""

    registry: DataFrame
    location_polls: DataFrame
    latest_polls: DataFrame

    def polls(self, endpoint: str) -> DataFrame:
        """Return the polls for ``endpoint``."""
        return {LOCATIONS: self.location_polls, LATEST: self.latest_polls}[endpoint]


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the input tables, always with their declared schemas.

    If the directory is also a warehouse root, stations and measurements are read from the warehouse.
    """

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def _read_main(self, table_name: str, schema: StructType) -> DataFrame:
        warehouse_table = Table(self.spark, f"{self.folder}/{table_name}", schema)
        if not warehouse_table.exists():
            return self._read(table_name, schema)
        df = warehouse_table.read()
        return conform_to_schema(
            df.select([name for name in schema.names if name in df.columns]), schema
        )

    def registry(self) -> DataFrame:
        """Read the registry of stations to poll. A station may be listed under several labels."""
        return self._read("station_registry", schemas.REGISTRY_SCHEMA)

    def location_polls(self) -> DataFrame:
        """Read the raw API responses containing station metadata."""
        return self._read(_POLL_TABLES[LOCATIONS], schemas.POLLS_SCHEMA)

    def latest_polls(self) -> DataFrame:
        """Read the raw API responses containing each station's latest readings."""
        return self._read(_POLL_TABLES[LATEST], schemas.POLLS_SCHEMA)

    def landing(self) -> Landing:
        """Read the registry and the polls from both endpoints."""
        return Landing(self.registry(), self.location_polls(), self.latest_polls())

    def poll_stream(self, endpoint: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read an endpoint's polls as a stream that processes each file once, on arrival."""
        reader = self.spark.readStream.schema(schemas.POLLS_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The streaming file source rejects a single-file path, but accepts a glob matching only that file.
        return reader.parquet(f"{self.folder}/{{{_POLL_TABLES[endpoint]}.parquet}}")

    def recorded_answers(self) -> DataFrame:
        """Read the API responses recorded for each request attempt in a previous run."""
        return self._read("api_responses", schemas.RECORDED_RESPONSES_SCHEMA)

    def records(self) -> DataFrame:
        """Read extracted measurements stored as flat JSON objects with varying keys."""
        return self._read("measurement_records", schemas.RECORDS_SCHEMA)

    def stations(self) -> DataFrame:
        """Read the station table, which may contain duplicate or null keys."""
        return self._read_main("locations", schemas.STATIONS_SCHEMA)

    def staged_stations(self) -> DataFrame:
        """Read the batch of station rows staged for loading."""
        return self._read("locations_stg", schemas.STATIONS_SCHEMA)

    def grain(self) -> str:
        """Return the time grain of the measurement table: ``hour`` or ``day``."""
        warehouse_table = Table(
            self.spark, f"{self.folder}/aq_measurements", schemas.MEASUREMENTS_SCHEMA
        )
        return (
            "day"
            if warehouse_table.schema()["date"].dataType == schemas.DATE
            else "hour"
        )

    def measurements(self, grain: str = "hour") -> DataFrame:
        """Read the measurement table, which may contain duplicate keys.

        Day-grain rows are returned as midnight UTC timestamps, and callers must opt in through ``grain``.
        Treating them as hourly data would shift them into the wrong local day.
        """
        if grain == "hour" and self.grain() == "day":
            raise ValueError(
                f"this job needs hours, but the measurements in {self.folder} are stored by day"
            )
        return self._read_main("aq_measurements", schemas.MEASUREMENTS_SCHEMA)

    def staged_measurements(self) -> DataFrame:
        """Read the batch of measurement rows staged for loading."""
        return self._read("aq_measurements_stg", schemas.MEASUREMENTS_SCHEMA)

    def country_names(self) -> DataFrame:
        """Read the lookup table mapping country codes to display names."""
        return self._read("country_names", schemas.COUNTRY_NAMES_SCHEMA)
