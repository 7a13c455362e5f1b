"""Interpolate a continuous daily pm25 surface between stations, with uncertainty estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, sqrt

from brisa.functions.geo import cartesian
from brisa.operators.kriging import fit_variogram, krige_grid, aggregate_supports
from brisa.operators.series import daily_pm25, transform_by_station
from brisa.operators.shapes import estimate_num_partitions
from brisa.operators.stations import get_geolocated_stations
from brisa.runtime import checkpoint_df
from brisa.sources.inputs import Inputs

NODES_PER_DEGREE = 20
# Z-score for a two-sided 90% prediction interval.
_Z_SCORE_90 = 1.645


def interpolate_daily_surface(
    measurements: DataFrame,
    stations: DataFrame,
    nodes_per_degree: int = NODES_PER_DEGREE,
    radius_km: float | None = None,
) -> DataFrame:
    """Return kriged ``pm25`` per local day and grid node, with a 90% prediction interval for a new station there.

    The field is modelled on the log scale, so the estimate is a median and the bounds are never negative.
    ``stations`` counts the stations used in the estimate, and ``nearest_km`` is the distance to the closest.

    The grid and the neighbour search both extend at least ``radius_km``. This defaults to the effective
    range of the fitted variogram. The interval widens with distance from the stations.
    """
    daily_df = transform_by_station(
        measurements,
        daily_pm25,
        estimate_num_partitions(measurements.sparkSession, measurements.count()),
    )
    geolocated_df = daily_df.join(
        get_geolocated_stations(stations).withColumns(cartesian()), "location_id"
    )
    supports_df = checkpoint_df(
        aggregate_supports(geolocated_df.withColumn("value", log1p("pm25")))
    )
    margin = sqrt("variance") * _Z_SCORE_90
    offsets = {"pm25": lit(0.0), "pm25_low": -margin, "pm25_high": margin}
    variogram = fit_variogram(supports_df)
    return krige_grid(
        supports_df, variogram, nodes_per_degree, radius_km or variogram.reach_km
    ).select(
        "day",
        "longitude",
        "latitude",
        *(
            greatest(expm1(col("estimate") + offset), lit(0.0)).alias(name)
            for name, offset in offsets.items()
        ),
        "stations",
        "nearest_km",
    )


def pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pm25 on a 0.05-degree grid between and around the stations, with prediction intervals."""
    inputs = Inputs(spark, data_dir)
    return interpolate_daily_surface(inputs.measurements(), inputs.stations())
