"""Particulate time series per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    weekday,
    when,
)

from brisa.functions.times import LOCAL_ZONE, hours, local_day, local_hour
from brisa.operators.series import (
    station_hour_window,
    first_peak_time,
    compute_hourly_means,
    compute_hourly_pm25,
    aggregate_by_station_hour,
)
from brisa.sources.inputs import Inputs

EPISODE_THRESHOLD = 35.0
MIN_EPISODE_HOURS = 3
MAX_INTERPOLATION_HOURS = 3


def compute_rolling_means(measurements: DataFrame, window_hours: int = 24) -> DataFrame:
    """Return the mean pm25 and pm10 over the ``window_hours`` clock hours ending at each stored station-hour."""
    window = station_hour_window().rangeBetween(1 - window_hours, 0)
    columns = []
    for name in ("pm25", "pm10"):
        columns.append(count(name).over(window).alias(f"{name}_hours"))
        columns.append(avg(name).over(window).alias(f"{name}_mean"))
    return compute_hourly_means(measurements, "pm25", "pm10").select(
        "location_id", "date", *columns
    )


def compute_diurnal_profiles(
    measurements: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return mean pm25 by station, weekend flag and local hour, and its ratio to the station's overall mean."""
    profile_keys = (weekday(local_day("date", zone)) >= 5).alias("weekend"), local_hour(
        "date", zone
    ).alias("local_hour")
    profiles_df = (
        compute_hourly_pm25(measurements)
        .groupBy("location_id", *profile_keys)
        .agg(
            count("*").alias("hours"),
            avg("pm25").alias("mean_pm25"),
            F.sum("pm25").alias("total"),
        )
    )
    station_window = Window.partitionBy("location_id")
    station_mean = F.sum("total").over(station_window) / F.sum("hours").over(
        station_window
    )
    return profiles_df.withColumn(
        "relative_level", try_divide("mean_pm25", station_mean)
    ).drop("total")


def find_pollution_episodes(
    measurements: DataFrame,
    threshold: float = EPISODE_THRESHOLD,
    min_hours: int = MIN_EPISODE_HOURS,
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive clock hours in which a station's pm25 exceeds ``threshold``."""
    exceedances_df = aggregate_by_station_hour(
        measurements.filter(col("pm25") > threshold), pm25=F.max("pm25")
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the run.
    numbered_df = exceedances_df.withColumn(
        "run", col("hour") - row_number().over(station_hour_window())
    )
    runs_df = numbered_df.groupBy("location_id", "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("hours"),
        F.max("pm25").alias("peak_pm25"),
        first_peak_time("pm25").alias("peak_date"),
    )
    return runs_df.filter(col("hours") >= min_hours).drop("run")


def resample_hourly(
    measurements: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_HOURS
) -> DataFrame:
    """Resample pm25 hourly from each station's first reading to its last, linearly interpolating short gaps."""
    intervals_df = compute_hourly_pm25(measurements).withColumns(
        {
            "span": coalesce(
                lead("hour").over(station_hour_window()) - col("hour"), lit(1)
            ),
            "rise": lead("pm25").over(station_hour_window()) - col("pm25"),
        }
    )
    span, step = col("span"), col("step")
    is_observed = step == 0
    can_interpolate = span <= max_gap_hours + 1
    interpolated_value = col("pm25") + col("rise") * step / span
    return intervals_df.withColumn("step", explode(sequence(lit(0), span - 1))).select(
        "location_id",
        (col("date") + hours(step)).alias("date"),
        when(is_observed, col("pm25"))
        .when(can_interpolate, interpolated_value)
        .alias("pm25"),
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def rolling_24h_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour means of pm25 and pm10, matching the averaging period of air quality limits."""
    return compute_rolling_means(Inputs(spark, data_dir).measurements())


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean pm25 by local hour, separately for weekdays and weekends."""
    return compute_diurnal_profiles(Inputs(spark, data_dir).measurements())


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a station's pm25 exceeds the episode threshold for several consecutive hours."""
    return find_pollution_episodes(Inputs(spark, data_dir).measurements())


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pm25 series for charts with a row for every hour, labelled observed, interpolated or missing."""
    return resample_hourly(Inputs(spark, data_dir).measurements())
