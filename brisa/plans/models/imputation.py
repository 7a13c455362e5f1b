"""Impute missing or invalid pm25 from the station's other readings in the same hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, log1p, when

from brisa.functions.readings import valid_reading, valid_humidity
from brisa.operators.regression import fit_log_linear
from brisa.operators.series import aggregate_by_station_hour
from brisa.plans.models.holdout import TEST_HOURS, is_test_hour
from brisa.runtime import checkpoint_df
from brisa.sources.inputs import Inputs

# Optional channels that correlate with pm25. Every estimate also requires pm10.
AUXILIARY_CHANNELS = ("pm1", "um003", "um005", "um010")


def _build_features() -> dict[str, Column]:
    """Build features from pm10, the other channels relative to pm10, and humidity.

    Missing-value indicators let the model compensate for absent inputs.
    """
    log_pm10 = log1p("pm10")
    optional = {name: log1p(name) - log_pm10 for name in AUXILIARY_CHANNELS} | {
        "humidity": col("humidity") / 100
    }
    features = {"coarse": log_pm10}
    for name, value in optional.items():
        features[f"from_{name}"] = coalesce(value, lit(0.0))
        features[f"lacks_{name}"] = col(name).isNull().cast("double")
    return features


def impute_pm25(measurements: DataFrame, test_hours: int = TEST_HOURS) -> DataFrame:
    """Estimate pm25 for station-hours with pm10 but no pm25 (``filled``) and for the holdout set (``test``).

    Estimates go into ``predicted`` and never overwrite measured values. They are null only
    if there is no training data.
    """
    means = {
        name: avg(valid_reading(name)) for name in ("pm25", "pm10", *AUXILIARY_CHANNELS)
    }
    hourly_df = aggregate_by_station_hour(
        measurements, humidity=avg(valid_humidity()), **means
    )
    role = (
        when(col("pm25").isNull(), "filled")
        .when(is_test_hour(measurements, test_hours), "test")
        .otherwise("train")
    )
    features = _build_features()
    features_df = checkpoint_df(
        hourly_df.filter(col("pm10").isNotNull()).withColumn("role", role)
    ).withColumns(features)
    model = fit_log_linear(
        features_df.filter(col("role") == "train"), list(features), "pm25"
    )
    predicted = model.prediction() if model else lit(None).cast("double")
    return features_df.filter(col("role") != "train").select(
        "location_id",
        "date",
        "role",
        "pm10",
        col("pm25").alias("actual"),
        predicted.alias("predicted"),
    )


def pm25_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pm25 where it is missing, and over the last three days for validation."""
    return impute_pm25(Inputs(spark, data_dir).measurements())
