"""Per-station exceedances of the daily health guidelines for particulates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from brisa.plans.dashboard.daily_stats import compute_daily_stats
from brisa.sources.inputs import Inputs

# The World Health Organization's 2021 guideline levels for 24-hour means, in µg/m³.
DAILY_LIMITS = {"pm25": 15.0, "pm10": 45.0}
# A daily mean is evaluated only if at least 75% of the day's hours were measured.
MIN_HOURS_PER_DAY = 18


def compute_exceedances(
    stats_df: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Count measured, evaluated and exceedance days per station and parameter, with the highest evaluated mean."""
    limit = coalesce(
        *(
            when(col("parameter") == name, threshold)
            for name, threshold in limits.items()
        )
    )
    # Round so that floating-point summation order cannot turn a mean equal to the limit into an exceedance.
    valid_mean = when(col("hours") >= MIN_HOURS_PER_DAY, F.round("mean_value", 9))
    daily_df = stats_df.filter(col("parameter").isin(*limits)).withColumn(
        "daily_limit", limit
    )
    return daily_df.groupBy("location_id", "parameter", "daily_limit").agg(
        count("*").alias("days_measured"),
        count(valid_mean).alias("days_judged"),
        count_if(valid_mean > col("daily_limit")).alias("days_above"),
        F.max(valid_mean).alias("worst_mean"),
    )


def guideline_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's pm25 and pm10 guideline exceedances on local days with sufficient coverage."""
    return compute_exceedances(
        compute_daily_stats(Inputs(spark, data_dir).measurements())
    )
