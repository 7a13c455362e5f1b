"""Audit the stored tables against the polls and the registry, and for internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from brisa.functions.times import day_of, hour_of, hours, is_within
from brisa.operators.polls import get_latest_measurements
from brisa.operators.sequences import rank_distinct_values, value_at_rank
from brisa.operators.shapes import unpivot_parameters
from brisa.schemas import MEASUREMENT_KEY, PARAMETERS
from brisa.sources.inputs import Inputs


def _filter_to_common_hours(
    polls: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both inputs to their overlapping hour range, using literal bounds for predicate pushdown."""
    bounds_df = polls.agg(
        hour_of(F.min("fetched_at")).alias("first"),
        hour_of(F.max("fetched_at")).alias("last"),
    )
    bounds_df = bounds_df.union(stored_df.agg(F.min("date"), F.max("date")))
    start, end = bounds_df.agg(F.max("first"), F.min("last") + hours(1)).first()
    if start is None:
        return polls, stored_df
    return polls.filter(is_within("fetched_at", start, end)), stored_df.filter(
        is_within("date", start, end)
    )


def reconcile(polls: DataFrame, registry: DataFrame, stored_df: DataFrame) -> DataFrame:
    """For each hour present in both inputs, count the stations whose stored rows do or do not match their poll."""
    polls, stored_df = _filter_to_common_hours(polls, stored_df)
    expected_df = get_latest_measurements(polls, registry, MEASUREMENT_KEY).withColumn(
        "from_poll", lit(True)
    )
    combined_df = expected_df.unionByName(stored_df.withColumn("from_poll", lit(False)))
    is_polled = col("polled")
    is_stored = col("kept")
    row_flags_df = combined_df.groupBy(*MEASUREMENT_KEY, *PARAMETERS).agg(
        bool_or("from_poll").alias("polled"), bool_or(~col("from_poll")).alias("kept")
    )
    key_flags_df = row_flags_df.groupBy(*MEASUREMENT_KEY).agg(
        bool_or(is_polled).alias("polled"),
        bool_or(is_stored).alias("kept"),
        bool_or(is_polled & is_stored).alias("equal"),
    )
    hourly_counts_df = key_flags_df.groupBy("date").agg(
        count_if("equal").alias("matching"),
        count_if(is_polled & is_stored & ~col("equal")).alias("differing"),
        count_if(~is_stored).alias("not_stored"),
        count_if(~is_polled).alias("not_polled"),
        (bool_or(is_polled) & bool_or(is_stored)).alias("on_both_sides"),
    )
    return hourly_counts_df.filter("on_both_sides").drop("on_both_sides")


def audit_station_coverage(
    registry: DataFrame, stations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return each station id with its row counts in the three tables and the first check that it fails."""
    hourly_counts_df = measurements.groupBy(*MEASUREMENT_KEY).agg(
        count("*").alias("measurement_rows")
    )
    combined_df = (
        registry.select("location_id", lit(1).alias("registry_rows"))
        .unionByName(
            stations.select("location_id", lit(1).alias("station_rows")),
            allowMissingColumns=True,
        )
        .unionByName(hourly_counts_df, allowMissingColumns=True)
    )
    count_columns = ("registry_rows", "station_rows", "measurement_rows")
    station_counts_df = (
        combined_df.filter(col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
            count("date").alias("hours"),
            F.max("date").alias("last_date"),
        )
    )
    finding = (
        when(col("measurement_rows") == 0, "never_measured")
        .when(col("station_rows") == 0, "no_station_row")
        .when(col("registry_rows") == 0, "unregistered")
        .when(col("station_rows") > 1, "repeated_station")
        .otherwise("ok")
    )
    return station_counts_df.withColumn("finding", finding)


def profile_columns(measurements: DataFrame) -> DataFrame:
    """Compute the counts, range and exact lower median of every parameter column per UTC day.

    The median uses counts per distinct value, ranked in slices, so no single task processes a whole day.
    """
    group_keys = ["day", "parameter"]
    dated_df = measurements.withColumn("day", day_of("date"))
    value = col("value")
    frequency = col("last_place") - col("first_place") + 1
    value_stats_df = (
        rank_distinct_values(
            unpivot_parameters(dated_df, ["day"], PARAMETERS), group_keys, "value"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(when(value < 0, frequency)).alias("negatives"),
            F.min(value).alias("min_value"),
            value_at_rank("value", ceil(col("total") / 2)).alias("median_value"),
            F.max(value).alias("max_value"),
        )
    )
    station_counts_df = dated_df.groupBy("day", "location_id").agg(
        count("*").alias("rows"), *(count(name).alias(name) for name in PARAMETERS)
    )
    counts_df = (
        unpivot_parameters(station_counts_df, ["day", "rows"], PARAMETERS)
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - value).alias("null_count"),
            count_if(value > 0).alias("stations"),
        )
    )
    return counts_df.join(value_stats_df, group_keys, "left").select(
        *group_keys,
        "row_count",
        "null_count",
        coalesce("negatives", lit(0)).alias("negative_count"),
        "stations",
        "min_value",
        "median_value",
        "max_value",
    )


def reconcile_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored measurements against the raw polls for each hour."""
    inputs = Inputs(spark, data_dir)
    return reconcile(inputs.latest_polls(), inputs.registry(), inputs.measurements())


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the stations that the report's join drops or duplicates."""
    inputs = Inputs(spark, data_dir)
    return audit_station_coverage(
        inputs.registry(), inputs.stations(), inputs.measurements()
    )


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every parameter column per day to help detect data drift."""
    return profile_columns(Inputs(spark, data_dir).measurements())
