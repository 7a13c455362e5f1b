"""Air quality by station, grid cell, city and country.

Measurements are aggregated to one row per station, or per station and day, before being joined to
the station table, so high-volume stations do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    grouping,
    row_number,
    struct,
    when,
)

from brisa.functions.times import LOCAL_ZONE, hour_number, local_day
from brisa.operators.series import (
    daily_pm25,
    first_peak_time,
    aggregate_by_station_hour,
)
from brisa.operators.shapes import unpivot_parameters
from brisa.operators.stations import (
    get_latest_stations,
    get_geolocated_stations,
    with_country_name,
)
from brisa.schemas import PARAMETERS
from brisa.sources.inputs import Inputs

CELLS_PER_DEGREE = 4
TOP_N_STATIONS = 10


def _pm25_aggregates() -> list[Column]:
    return [
        count("*").alias("stations"),
        avg("pm25").alias("mean_pm25"),
        F.max("pm25").alias("max_pm25"),
    ]


def get_latest_values(
    measurements: DataFrame, stations: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Return the latest value per station and parameter, with station metadata and age as of the table's last hour."""
    latest_df = measurements.groupBy("location_id").agg(
        *(
            F.max(
                when(col(name).isNotNull(), struct("date", col(name).alias("value")))
            ).alias(name)
            for name in PARAMETERS
        )
    )
    station_cols = ("name", "country", "longitude", "latitude")
    enriched_df = latest_df.join(
        with_country_name(get_latest_stations(stations), country_names),
        "location_id",
        "left",
    )
    long_df = unpivot_parameters(
        enriched_df, ["location_id", *station_cols], PARAMETERS
    ).filter("value IS NOT NULL")
    last_hour = measurements.select(hour_number(F.max("date"))).scalar()
    age = (last_hour - hour_number(col("value.date"))).alias("age_hours")
    return long_df.select(
        "location_id", "parameter", "value.date", "value.value", age, *station_cols
    )


def compute_regional_means(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up the stations' daily pm25 to city, country and network level."""
    enriched_df = daily_pm25(measurements).join(
        get_latest_stations(stations), "location_id"
    )
    grouping_sets = [["day", "country", "city"], ["day", "country"], ["day"]]
    level = (
        when(grouping("city") == 0, "city")
        .when(grouping("country") == 0, "country")
        .otherwise("all")
    )
    rollup_df = enriched_df.groupingSets(grouping_sets, "day", "country", "city").agg(
        level.alias("level"), *_pm25_aggregates()
    )
    return rollup_df.select(
        "day", "level", "country", "city", "stations", "mean_pm25", "max_pm25"
    )


def compute_grid_means(
    measurements: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate the stations' daily pm25 by longitude-latitude grid cell."""
    cells_df = get_geolocated_stations(stations).select(
        "location_id",
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
    )
    enriched_df = daily_pm25(measurements).join(cells_df, "location_id")
    return enriched_df.groupBy("day", "cell_x", "cell_y").agg(*_pm25_aggregates())


def find_top_peaks(
    measurements: DataFrame,
    stations: DataFrame,
    country_names: DataFrame,
    top_n: int = TOP_N_STATIONS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the ``top_n`` stations by peak pm25 for each country and local day.

    The rank filter lets each task keep only its local top N before the shuffle, so a large
    country's rows do not all end up in one task.
    """
    hourly_df = aggregate_by_station_hour(
        measurements.filter(col("pm25") >= 0), pm25=F.max("pm25")
    )
    peaks_df = hourly_df.groupBy(
        "location_id", local_day("date", zone).alias("day")
    ).agg(F.max("pm25").alias("peak_pm25"), first_peak_time("pm25").alias("peak_date"))
    enriched_df = peaks_df.join(
        with_country_name(get_latest_stations(stations), country_names), "location_id"
    )
    rank_window = Window.partitionBy("day", "country").orderBy(
        desc("peak_pm25"), "location_id"
    )
    top_stations_df = enriched_df.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return top_stations_df.select(
        "day", "country", "place", "location_id", "name", "peak_pm25", "peak_date"
    )


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per station and parameter, with its age and location, for the live map."""
    inputs = Inputs(spark, data_dir)
    return get_latest_values(
        inputs.measurements(), inputs.stations(), inputs.country_names()
    )


def regional_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pm25 at network, country and city level for drill-down."""
    inputs = Inputs(spark, data_dir)
    return compute_regional_means(inputs.measurements(), inputs.stations())


def map_grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pm25 on a quarter-degree grid for the heat map."""
    inputs = Inputs(spark, data_dir)
    return compute_grid_means(inputs.measurements(), inputs.stations())


def worst_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest pm25 peak for each country and day."""
    inputs = Inputs(spark, data_dir)
    return find_top_peaks(
        inputs.measurements(), inputs.stations(), inputs.country_names()
    )
