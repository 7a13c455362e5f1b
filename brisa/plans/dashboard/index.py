"""The dashboard's main metric: an hourly NowCast air quality index (AQI) that responds to rapid changes."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from brisa.operators.series import station_hour_window, compute_hourly_means
from brisa.sources.inputs import Inputs

WINDOW_HOURS = 12
MIN_WEIGHT = 0.5
# AQI breakpoints and the corresponding concentrations for each parameter, in µg/m³.
INDEX_LEVELS = (0, 50, 100, 150, 200, 300, 500)
BREAKPOINTS = {
    "pm25": (0, 9, 35.4, 55.4, 125.4, 225.4, 325.4),
    "pm10": (0, 54, 154, 254, 354, 424, 604),
}


def _nowcast(name: str) -> Column:
    """Return the window's exponentially weighted mean, with faster decay when the values vary more."""

    def over_trailing_window(hours: int, aggregate: Column) -> Column:
        return aggregate.over(station_hour_window().rangeBetween(1 - hours, 0))

    min_max_ratio = try_divide(
        over_trailing_window(WINDOW_HOURS, F.min(name)),
        over_trailing_window(WINDOW_HOURS, F.max(name)),
    )
    decay_factor = greatest(coalesce(min_max_ratio, lit(1.0)), lit(MIN_WEIGHT))
    non_null_reading = when(
        col(name).isNotNull(), struct("hour", col(name).alias("value"))
    )

    def add_weighted_reading(acc: Column, reading: Column) -> Column:
        weight = F.pow(decay_factor, col("hour") - reading["hour"])
        return array(acc[0] + weight * reading["value"], acc[1] + weight)

    readings = over_trailing_window(WINDOW_HOURS, collect_list(non_null_reading))
    weighted_mean = F.aggregate(
        readings, lit([0.0, 0.0]), add_weighted_reading, lambda acc: acc[0] / acc[1]
    )
    return when(over_trailing_window(3, count(name)) >= 2, weighted_mean)


def _interpolate_aqi(name: str) -> Column:
    """Convert a NowCast to AQI by linear interpolation between breakpoints, extrapolating beyond the last."""
    concentration = col(f"{name}_nowcast")
    aqi = lit(None)
    for (conc_low, aqi_low), (conc_high, aqi_high) in pairwise(
        zip(BREAKPOINTS[name], INDEX_LEVELS)
    ):
        aqi = when(
            concentration >= conc_low,
            aqi_low
            + (concentration - conc_low)
            * (aqi_high - aqi_low)
            / (conc_high - conc_low),
        ).otherwise(aqi)
    return aqi


def compute_hourly_aqi(measurements: DataFrame) -> DataFrame:
    """Return the NowCast values for each stored station-hour, with the highest sub-index as ``aqi``.

    A NowCast is null unless at least two of the three most recent hours have values.
    """
    nowcasts = (_nowcast(name).alias(f"{name}_nowcast") for name in BREAKPOINTS)
    hourly_df = compute_hourly_means(measurements, *BREAKPOINTS).select(
        "location_id", "date", *nowcasts
    )
    return hourly_df.withColumn("aqi", greatest(*map(_interpolate_aqi, BREAKPOINTS)))


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI for each stored station-hour from the trailing 12 hours of pm25 and pm10."""
    return compute_hourly_aqi(Inputs(spark, data_dir).measurements())
