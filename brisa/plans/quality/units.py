"""Standardise temperature and pressure units so that values are comparable across stations.

Ingestion stores the raw values without their units, so units are inferred from the polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lower, mode, trim, when

from brisa.operators.joins import lookup_join
from brisa.plans.ingest.readings import explode_readings
from brisa.runtime import checkpoint_df
from brisa.schemas import STATION_KEY
from brisa.sources.inputs import Inputs

# (offset, scale) per supported unit: (value - offset) / scale gives degrees Celsius or hPa.
UNIT_CONVERSIONS = {
    "temperature": {"c": (0.0, 1.0), "f": (32.0, 1.8), "k": (273.15, 1.0)},
    "pressure": {"hpa": (0.0, 1.0), "mb": (0.0, 1.0), "pa": (0.0, 100.0)},
}
# Plausible surface ranges in degrees Celsius and hPa. Anything outside is a fault code or has the wrong unit.
VALID_RANGES = {"temperature": (-90.0, 60.0), "pressure": (300.0, 1_100.0)}


def infer_station_units(polls: DataFrame) -> DataFrame:
    """Return the most frequent supported unit per station and parameter, breaking ties alphabetically."""
    unit = lower(trim("unit"))
    readings = explode_readings(polls).filter(col("parameter").isin(*UNIT_CONVERSIONS))
    modal_units = (
        mode(
            when((col("parameter") == parameter) & unit.isin(*supported_units), unit),
            True,
        ).alias(f"{parameter}_unit")
        for parameter, supported_units in UNIT_CONVERSIONS.items()
    )
    return readings.groupBy("location_id").agg(*modal_units)


def _convert_to_standard_unit(parameter: str) -> Column:
    value = coalesce(
        *(
            when(col(f"{parameter}_unit") == unit, (col(parameter) - offset) / scale)
            for unit, (offset, scale) in UNIT_CONVERSIONS[parameter].items()
        )
    )
    return when(value.between(*VALID_RANGES[parameter]), value)


def standardise_units(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Convert temperature to Celsius and pressure to hPa. Unknown units and out-of-range values yield null."""
    return lookup_join(measurements, units, STATION_KEY, "left").select(
        "location_id",
        "date",
        _convert_to_standard_unit("temperature").alias("temperature_c"),
        "temperature_unit",
        _convert_to_standard_unit("pressure").alias("pressure_hpa"),
        "pressure_unit",
    )


def weather_in_standard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored temperatures and pressures in standard units, along with their source units."""
    inputs = Inputs(spark, data_dir)
    return standardise_units(
        inputs.measurements(), checkpoint_df(infer_station_units(inputs.latest_polls()))
    )
