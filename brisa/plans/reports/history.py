"""Query historical measurements by time range, joined with station metadata."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brisa.operators.joins import lookup_join
from brisa.plans.reports.daily import EXAMPLE_DAY
from brisa.schemas import REPORT_PARAMETERS, STATION_KEY
from brisa.sources.inputs import Inputs
from brisa.sources.warehouse import Warehouse


def get_readings_between(
    warehouse: Warehouse, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Return report readings from ``start`` up to ``end``, joined with all matching station rows."""
    stations = warehouse.stations.read().select("location_id", "name", "city")
    station_readings = lookup_join(
        warehouse.measurements.read_between(start, end), stations, STATION_KEY
    )
    return station_readings.select(
        "location_id", "name", "city", "date", *REPORT_PARAMETERS
    )


def clustered_range_scan(
    spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY
) -> DataFrame:
    """Load stations and measurements into a scratch warehouse and read the seven UTC days before ``day``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.take_in(inputs.stations(), inputs.measurements())
    end = dt.datetime.combine(day, dt.time())
    return get_readings_between(warehouse, end - dt.timedelta(days=7), end)
