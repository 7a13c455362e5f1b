"""Tables and document stores under a single root directory."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brisa import schemas
from brisa.runtime import new_scratch_dir, run_concurrently
from brisa.schemas import BIGINT, MEASUREMENT_KEY, STATION_KEY, TIMESTAMP, build_schema
from brisa.sources.documents import DocumentStore
from brisa.sources.tables import Table

MEASUREMENT_SCHEMAS = {
    "hour": schemas.MEASUREMENTS_SCHEMA,
    "day": schemas.DAILY_MEASUREMENTS_SCHEMA,
}


class Warehouse:
    """Stations, measurements at hourly or daily ``grain``, and the supporting tables for their loads.

    Both main tables are distributed by station. Stations are sorted by ID and measurements by date.
    If ``shards`` is set on the first write, each station's shard is fixed from then on.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str = "hour",
        shards: int | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.grain = grain
        self._tables: dict[str, Table] = {}
        measurement_schema = MEASUREMENT_SCHEMAS[grain]
        distribution = {"distribute_by": STATION_KEY, "shards": shards}
        self.stations = self.table(
            "locations",
            schemas.STATIONS_SCHEMA,
            keys=STATION_KEY,
            sort_by=STATION_KEY,
            **distribution,
        )
        self.measurements = self.table(
            "aq_measurements",
            measurement_schema,
            keys=MEASUREMENT_KEY,
            day_column="date",
            sort_by=("date", "location_id"),
            **distribution,
        )
        self.staged_stations = self.table("locations_stg", schemas.STATIONS_SCHEMA)
        self.staged_measurements = self.table(
            "aq_measurements_stg", measurement_schema, day_column="date"
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, grain: str = "hour", shards: int | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_dir(spark), grain, shards)

    def table(self, name: str, schema: StructType, **layout: Any) -> Table:
        """Return the named table. See :class:`Table` for the layout options."""
        return self._tables.setdefault(
            name, Table(self.spark, f"{self.root}/{name}", schema, **layout)
        )

    def documents(self, name: str) -> DocumentStore:
        """Return the named store of daily documents."""
        return DocumentStore(self.spark, f"{self.root}/{name}")

    def skipped_polls(self, endpoint: str) -> Table:
        """Return an endpoint's quarantine table, which records each skipped poll once with the reason."""
        name = f"skipped_polls/{endpoint}"
        return self.table(
            name,
            schemas.SKIPPED_POLLS_SCHEMA,
            keys=["poll_id"],
            day_column="fetched_at",
        )

    def winners(self, table: Table) -> Table:
        """Return the ledger that records the source poll for each key loaded into a main table from polls."""
        schema = build_schema(table.key_columns, fetched_at=TIMESTAMP, poll_id=BIGINT)
        layout = {
            "keys": table.keys,
            "day_column": table.day_column,
            "split_days_by": table.split_days_by,
        }
        job_name = (
            "load_stations" if table.path == self.stations.path else "load_measurements"
        )
        return Table(self.spark, f"{self.root}/ledgers/{job_name}", schema, **layout)

    def replace_rows(
        self, table: Table, df: DataFrame, schema: StructType | None = None
    ) -> None:
        """Overwrite a main table and clear its ledger of source polls."""
        if (ledger := self.winners(table)).exists():
            ledger.recreate()
        table.overwrite(df, schema)

    def create_if_absent(self) -> None:
        """Create the main and staging tables if they do not exist."""
        for table in (
            self.stations,
            self.staged_stations,
            self.measurements,
            self.staged_measurements,
        ):
            table.create_if_absent()

    def take_in(self, stations_df: DataFrame, measurements_df: DataFrame) -> None:
        """Overwrite both main tables with external data, using this warehouse's layout."""
        run_concurrently(
            self.spark,
            lambda: self.replace_rows(self.stations, stations_df),
            lambda: self.replace_rows(self.measurements, measurements_df),
        )

    def check_grain(self) -> None:
        """Raise ``ValueError`` if the stored measurements do not have the configured grain."""
        if (
            self.measurements.schema()["date"].dataType
            != self.measurements.declared["date"].dataType
        ):
            raise ValueError(f"{self.measurements.path} is not stored by {self.grain}")
