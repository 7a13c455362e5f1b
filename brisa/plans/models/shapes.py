"""Cluster stations by their daily pm25 profile, normalized to remove the overall level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    hour,
    size,
    sort_array,
    struct,
    transform,
)

from brisa.operators.kmeans import with_clusters
from brisa.operators.series import compute_hourly_pm25
from brisa.runtime import checkpoint_df
from brisa.sources.inputs import Inputs

NUM_CLUSTERS = 4


def compute_daily_profiles(measurements: DataFrame) -> DataFrame:
    """Compute each station's mean pm25 per UTC hour of day, normalized by the average of the 24 means.

    Stations that are missing an hour of the day, or always read zero, are excluded.
    """
    hourly_means_df = (
        compute_hourly_pm25(measurements)
        .groupBy("location_id", hour("date").alias("of_day"))
        .agg(count("*").alias("hours"), avg("pm25").alias("pm25"))
    )
    cycles_df = hourly_means_df.groupBy("location_id").agg(
        F.sum("hours").alias("hours"),
        avg("pm25").alias("level"),
        sort_array(collect_list(struct("of_day", "pm25")))["pm25"].alias("cycle"),
    )
    profile = transform("cycle", lambda value: value / col("level")).alias("shape")
    return cycles_df.filter((size("cycle") == 24) & (col("level") > 0)).select(
        "location_id", "hours", profile
    )


def cluster_daily_profiles(
    measurements: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the cluster and distance to its centroid for each station that has a daily profile."""
    profiles_df = checkpoint_df(compute_daily_profiles(measurements))
    return with_clusters(profiles_df, "location_id", "shape", num_clusters).drop(
        "shape"
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters with similar daily pm25 profiles, such as rush-hour or night peaks."""
    return cluster_daily_profiles(Inputs(spark, data_dir).measurements())
