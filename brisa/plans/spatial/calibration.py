"""Calibrate low-cost sensors, which overestimate in high humidity, against reference-grade monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, when

from brisa.functions.readings import valid_reading, valid_humidity
from brisa.operators.joins import lookup_join
from brisa.operators.proximity import merge_colocated_stations, nearest_within
from brisa.operators.series import aggregate_by_station_hour
from brisa.operators.stations import get_geolocated_stations
from brisa.runtime import checkpoint_df
from brisa.schemas import LOW_COST, REFERENCE_GRADE
from brisa.sources.inputs import Inputs

MAX_REFERENCE_DISTANCE_KM = 10.0
MIN_PAIRED_HOURS = 48
# Treat pm25 and humidity as collinear when 1 - r^2 is within rounding error of zero.
COLLINEARITY_TOLERANCE = 1e-12


def find_nearest_references(
    stations: DataFrame, km: float = MAX_REFERENCE_DISTANCE_KM
) -> DataFrame:
    """Match low-cost stations to the nearest reference-grade monitor within ``km``, dropping unmatched stations."""
    sensor_type = col("sensor_type")
    points, station_points = merge_colocated_stations(
        get_geolocated_stations(stations).filter(
            sensor_type.isin(LOW_COST, REFERENCE_GRADE)
        ),
        "sensor_type",
    )
    nearest_references = nearest_within(
        points.filter(sensor_type == LOW_COST),
        points.filter(sensor_type == REFERENCE_GRADE),
        km,
    )
    station_pairs = lookup_join(
        station_points, checkpoint_df(nearest_references), ["point"]
    )
    return station_pairs.select("location_id", col("nearest").alias("anchor_id"))


def join_reference_hours(
    measurements: DataFrame, station_pairs: DataFrame
) -> DataFrame:
    """Join each station's hourly ``pm25`` and ``humidity`` with its reference monitor's pm25, as ``truth``."""
    hourly = aggregate_by_station_hour(
        measurements, pm25=avg(valid_reading("pm25")), humidity=avg(valid_humidity())
    )
    hourly = hourly.filter(col("pm25").isNotNull())
    sensor_readings = hourly.filter(col("humidity").isNotNull()).join(
        station_pairs, "location_id"
    )
    reference_readings = hourly.select(
        col("location_id").alias("anchor_id"), "date", col("pm25").alias("truth")
    )
    return sensor_readings.join(reference_readings, ["anchor_id", "date"])


def fit_corrections(
    paired_readings: DataFrame, min_hours: int = MIN_PAIRED_HOURS
) -> DataFrame:
    """Fit a least-squares regression of ``truth`` on ``pm25`` and ``humidity`` for each station.

    The fit is null if there is no unique solution. Both coefficients are computed in closed form from
    covariances, so all stations are fitted in one shuffle.
    """
    station_window = Window.partitionBy("location_id")
    columns = {"p": "pm25", "h": "humidity", "t": "truth"}
    moments = {
        symbol: avg(name).over(station_window) for symbol, name in columns.items()
    }
    moments |= {
        a + b: covar_pop(columns[a], columns[b]).over(station_window)
        for a, b in ("pp", "ph", "hh", "pt", "ht")
    }
    mean_p, mean_h, mean_t, var_p, cov_ph, var_h, cov_pt, cov_ht = map(col, moments)

    has_variance = (var_p > (mean_p * COLLINEARITY_TOLERANCE) ** 2) & (
        var_h > (mean_h * COLLINEARITY_TOLERANCE) ** 2
    )
    determinant = when(
        has_variance & (cov_ph * cov_ph < var_p * var_h * (1 - COLLINEARITY_TOLERANCE)),
        var_p * var_h - cov_ph * cov_ph,
    )
    weights = {
        "pm25_weight": try_divide(cov_pt * var_h - cov_ht * cov_ph, determinant),
        "humidity_weight": try_divide(cov_ht * var_p - cov_pt * cov_ph, determinant),
    }
    pm25_weight, humidity_weight = map(col, weights)
    intercept = mean_t - pm25_weight * mean_p - humidity_weight * mean_h
    residual = (
        col("truth")
        - intercept
        - pm25_weight * col("pm25")
        - humidity_weight * col("humidity")
    )
    fits = (
        paired_readings.withColumns(moments)
        .withColumns(weights)
        .groupBy("location_id", "anchor_id")
        .agg(
            count("*").alias("hours"),
            F.max(intercept).alias("intercept"),
            *(F.max(name).alias(name) for name in weights),
            sqrt(avg(residual**2)).alias("rmse"),
        )
    )
    return fits.filter(col("hours") >= min_hours)


def low_cost_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a humidity-aware correction for each low-cost sensor against its nearest reference monitor."""
    inputs = Inputs(spark, data_dir)
    return fit_corrections(
        join_reference_hours(
            inputs.measurements(), find_nearest_references(inputs.stations())
        )
    )
