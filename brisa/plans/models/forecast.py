"""Forecast pm25 several hours ahead with one model for all stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, cos, hour, lit, log1p, sin

from brisa.operators.regression import fit_log_linear
from brisa.operators.series import station_hour_window, compute_hourly_pm25
from brisa.plans.models.holdout import TEST_HOURS, is_test_hour
from brisa.runtime import checkpoint_df
from brisa.sources.inputs import Inputs

FORECAST_HORIZON_HOURS = 6


def _with_features(
    hourly_df: DataFrame, horizon_hours: int
) -> tuple[DataFrame, list[str]]:
    """Return the station-hours that have a lagged ``earlier`` value, with the features known at that time.

    The features are the station's long-run mean, its hour-of-day baseline at the target and lagged
    hours, its recent deviation from that baseline, and a cyclical encoding of the hour of day.
    """

    def lagged_mean(
        value: Column | str, window_hours: int | None, *extra_partition_columns: Column
    ) -> Column:
        start = (
            Window.unboundedPreceding
            if window_hours is None
            else 1 - horizon_hours - window_hours
        )
        return avg(value).over(
            station_hour_window(*extra_partition_columns).rangeBetween(
                start, -horizon_hours
            )
        )

    series_df = hourly_df.repartition("location_id").withColumn("level", log1p("pm25"))
    series_df = series_df.withColumn("usual", lagged_mean("level", None, hour("date")))
    deviation = col("level") - col("usual")
    lagged_df = series_df.withColumns(
        {
            "earlier": lagged_mean("pm25", 1),
            "long_run": lagged_mean("level", None),
            "usual_earlier": lagged_mean("usual", 1),
            "excess_3h": lagged_mean(deviation, 3),
            "excess_12h": lagged_mean(deviation, 12),
        }
    )
    features = {
        "level_earlier": log1p("earlier"),
        "long_run": col("long_run"),
        **{name: coalesce(name, "long_run") for name in ("usual", "usual_earlier")},
        **{name: coalesce(name, lit(0.0)) for name in ("excess_3h", "excess_12h")},
    }
    for harmonic in (1, 2):
        angle = hour("date") * (harmonic * math.tau / 24)
        features |= {f"sin_{harmonic}": sin(angle), f"cos_{harmonic}": cos(angle)}
    return lagged_df.filter(col("earlier").isNotNull()).withColumns(features), list(
        features
    )


def backtest(
    measurements: DataFrame,
    horizon_hours: int = FORECAST_HORIZON_HOURS,
    test_hours: int = TEST_HOURS,
) -> DataFrame:
    """Train on all but the last ``test_hours`` and forecast those, with ``earlier`` as the persistence baseline.

    With no training data, the forecast falls back to that baseline.
    """
    features_df, feature_names = _with_features(
        compute_hourly_pm25(measurements), horizon_hours
    )
    features_df = checkpoint_df(
        features_df.withColumn("is_test", is_test_hour(measurements, test_hours))
    )
    model = fit_log_linear(features_df.filter(~col("is_test")), feature_names, "pm25")
    predicted = model.prediction() if model else col("earlier")
    return features_df.filter("is_test").select(
        "location_id",
        "date",
        col("pm25").alias("actual"),
        "earlier",
        predicted.alias("predicted"),
    )


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's six-hour-ahead pm25 forecasts and actual values for the last three days."""
    return backtest(Inputs(spark, data_dir).measurements())
