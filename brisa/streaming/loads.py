"""Upsert incoming polls into the station and measurement tables. A late poll never overwrites a newer one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.polls import LOCATIONS
from brisa.plans.loads.polled import load_measurement_polls, load_station_polls
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.base import PollStreamJob


class StationLoad(PollStreamJob):
    """Maintains one row per station from its latest valid metadata."""

    name = "load_stations"
    endpoint = LOCATIONS

    @property
    def table(self) -> Table:
        return self.warehouse.stations

    def process(self, batch_df: DataFrame) -> None:
        load_station_polls(self.warehouse, batch_df, self.inputs.registry())


class MeasurementLoad(PollStreamJob):
    """Maintains one row per station and hour (or day) from the latest valid poll.

    Hourly tables are sub-partitioned by hour, so a micro-batch rewrites only the affected hours.
    """

    name = "load_measurements"

    @property
    def table(self) -> Table:
        return self.warehouse.measurements

    def process(self, batch_df: DataFrame) -> None:
        hour = F.hour("date") if self.warehouse.grain == "hour" else None
        load_measurement_polls(
            self.warehouse, batch_df, self.inputs.registry(), split_days_by=hour
        )


def stream_load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the station poll stream into a copy of the station table and return the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.stations.append(inputs.stations())
    return StationLoad(warehouse, inputs).drain()


def stream_load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the poll stream into a copy of the measurement table and return the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.measurements.append(inputs.measurements())
    return MeasurementLoad(warehouse, inputs).drain()
