"""Hourly and daily time series per station, built from stored measurements.

:func:`aggregate_by_station_hour` reduces each station to one row per clock hour, with partial
aggregation before the shuffle. A window over one station's hours is therefore bounded by the
time range (at most 8,784 rows a year), regardless of the size of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from brisa.functions.readings import valid_reading
from brisa.functions.times import LOCAL_ZONE, hour_number, local_day
from brisa.operators.joins import split_off_hot_keys


def list_local_days(measurements: DataFrame, zone: str = LOCAL_ZONE) -> list[dt.date]:
    """Return the sorted distinct days that have measurements, in time zone ``zone``."""
    return sorted(
        day
        for (day,) in measurements.select(local_day("date", zone)).distinct().collect()
    )


def aggregate_by_station_hour(measurements: DataFrame, **values: Column) -> DataFrame:
    """Compute the given aggregates per station and ``date``, and add the numeric hour index ``hour``."""
    aggregates = (agg_expr.alias(name) for name, agg_expr in values.items())
    hourly_df = measurements.groupBy("location_id", "date").agg(*aggregates)
    return hourly_df.withColumn("hour", hour_number("date"))


def compute_hourly_means(measurements: DataFrame, *parameters: str) -> DataFrame:
    """Return the mean of each parameter's valid values per stored station-hour, or null if there are none."""
    return aggregate_by_station_hour(
        measurements, **{name: avg(valid_reading(name)) for name in parameters}
    )


def compute_hourly_pm25(measurements: DataFrame) -> DataFrame:
    """Return the mean valid ``pm25`` per station-hour, omitting hours without a valid reading."""
    return aggregate_by_station_hour(
        measurements.filter(col("pm25") >= 0), pm25=avg("pm25")
    )


def daily_pm25(measurements: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the mean ``pm25`` per station and local ``day``. An hour with duplicate rows counts once."""
    by_day = compute_hourly_pm25(measurements).groupBy(
        "location_id", local_day("date", zone).alias("day")
    )
    return by_day.agg(avg("pm25").alias("pm25"))


def transform_by_station(
    measurements: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    num_partitions: int,
) -> DataFrame:
    """Apply ``transform``, which must start with an hourly aggregation and process stations independently.

    Most stations have about one row an hour, so map-side aggregation costs memory and saves nothing. Their raw rows are
    shuffled once into ``num_partitions`` for the whole transform. Only hot keys too large for a task are pre-aggregated.
    """
    regular_df, hot_df = split_off_hot_keys(measurements, ["location_id"])
    result_df = transform(regular_df.repartition(num_partitions, "location_id"))
    return result_df if hot_df is None else result_df.unionByName(transform(hot_df))


def station_hour_window(*extra_keys: Column | str) -> WindowSpec:
    """Return a window partitioned by station and ``extra_keys``, ordered by hour."""
    return Window.partitionBy("location_id", *extra_keys).orderBy("hour")


def first_peak_time(value_col: str) -> Column:
    """Return an aggregate expression for the earliest ``date`` at which ``value_col`` reaches its maximum."""
    return F.min(struct(-col(value_col), "date"))["date"]
