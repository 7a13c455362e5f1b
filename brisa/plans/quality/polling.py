"""Polling health metrics for each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    floor,
    lit,
    transform,
)

from brisa.functions.times import day_of, parse_time, seconds_between
from brisa.operators.polls import (
    POLL_ORDER,
    is_http_error,
    deduplicate_polls,
    parse_latest,
    filter_valid_polls,
)
from brisa.operators.sequences import assign_slices, find_consecutive_runs
from brisa.schemas import POLL_HEADER_SCHEMA, STATION_KEY
from brisa.sources.inputs import Inputs

STALE_AFTER_HOURS = 3
MIN_STREAK_LENGTH = 3


def compute_staleness(
    polls: DataFrame, stale_after_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """Summarise the lag between each poll's latest sensor timestamp and its fetch time, per station and UTC day."""
    sensor_time = array_max(transform(array_distinct("items.lastUpdated"), parse_time))
    poll_times = deduplicate_polls(
        filter_valid_polls(parse_latest(polls)).select(
            *POLL_HEADER_SCHEMA.names, sensor_time.alias("sensor_time")
        )
    )
    age_seconds = seconds_between("sensor_time", "fetched_at")
    return poll_times.groupBy("location_id", day_of("fetched_at").alias("day")).agg(
        count("*").alias("polls"),
        count_if(col("sensor_time").isNull()).alias("undated"),
        count_if(age_seconds > stale_after_hours * 3600).alias("stale"),
        floor(F.max(age_seconds)).cast("bigint").alias("max_age_seconds"),
    )


def find_failure_streaks(
    polls: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive failed polls per station, with their recovery times."""
    outcomes = parse_latest(polls).select(
        *POLL_HEADER_SCHEMA.names,
        col("reason").isNotNull().alias("failed"),
        lit(1).alias("polls"),
        is_http_error().cast("int").alias("http_errors"),
    )
    sliced_outcomes = assign_slices(
        deduplicate_polls(outcomes), STATION_KEY, POLL_ORDER
    )
    runs = find_consecutive_runs(
        sliced_outcomes,
        STATION_KEY,
        POLL_ORDER,
        ["failed"],
        polls=F.sum,
        http_errors=F.sum,
    )
    return runs.filter(col("state.failed") & (col("polls") >= min_length)).select(
        col("first.poll_id").alias("first_poll_id"),
        "location_id",
        col("first.fetched_at").alias("started_at"),
        col("last.fetched_at").alias("ended_at"),
        "polls",
        "http_errors",
        col("next.fetched_at").alias("recovered_at"),
    )


def stale_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale sensor values, which appear fresh after loading because they are timestamped with the fetch time."""
    return compute_staleness(Inputs(spark, data_dir).latest_polls())


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with consecutive poll failures and report when they recovered."""
    return find_failure_streaks(Inputs(spark, data_dir).latest_polls())
