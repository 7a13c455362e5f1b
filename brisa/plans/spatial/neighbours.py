"""Compare stations with their neighbours to distinguish hotspots or sensor bias from regional pollution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from brisa.functions.geo import AXES, cartesian
from brisa.operators.medians import with_neighbour_median
from brisa.operators.series import daily_pm25
from brisa.operators.stations import get_geolocated_stations
from brisa.sources.inputs import Inputs

NEIGHBOUR_RADIUS_KM = 5.0


def compare_with_neighbours(
    measurements: DataFrame, stations: DataFrame, km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compare each geolocated station's daily pm25 with the exact median of all other stations within ``km``."""
    geolocated_readings = daily_pm25(measurements).join(
        get_geolocated_stations(stations).withColumns(cartesian()), "location_id"
    )
    daily_values = geolocated_readings.select(
        "location_id", "day", *AXES, col("pm25").alias("value")
    )
    return with_neighbour_median(daily_values, km).select(
        "location_id",
        "day",
        col("value").alias("pm25"),
        col("others").alias("neighbours"),
        col("median").alias("neighbour_pm25"),
        try_divide("value", "median").alias("ratio"),
    )


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily pm25 with that of stations within five kilometres."""
    inputs = Inputs(spark, data_dir)
    return compare_with_neighbours(inputs.measurements(), inputs.stations())
