"""Reconstruct the station attribute history (SCD Type 2) that upserts to the station table overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from brisa.functions.readings import parameter_columns
from brisa.operators.polls import (
    get_latest_polls,
    deduplicate_polls,
    parse_latest,
    parse_locations,
    station_columns,
    filter_valid_polls,
)
from brisa.operators.sequences import (
    forward_fill,
    assign_slices,
    numbered,
    find_consecutive_runs,
)
from brisa.operators.stations import STATION_ATTRIBUTES
from brisa.schemas import POLL_HEADER_SCHEMA, STATION_KEY
from brisa.sources.inputs import Inputs


def _get_station_versions(location_polls: DataFrame) -> DataFrame:
    """Return one valid snapshot per station and fetch timestamp."""
    valid_df = filter_valid_polls(parse_locations(location_polls)).select(
        station_columns()
    )
    return get_latest_polls(valid_df, ["location_id", "fetched_at"])


def versions(location_polls: DataFrame) -> DataFrame:
    """Return one row per period in which a station's attributes were unchanged, numbered from 1."""
    snapshots_df = assign_slices(
        _get_station_versions(location_polls), STATION_KEY, ["fetched_at"]
    ).withColumn("polls", lit(1))
    runs_df = find_consecutive_runs(
        snapshots_df, STATION_KEY, ["fetched_at"], STATION_ATTRIBUTES, polls=F.sum
    )
    validity_columns = col("first.fetched_at").alias("valid_from"), col(
        "next.fetched_at"
    ).alias("valid_to")
    history_df = runs_df.select("location_id", "state.*", *validity_columns, "polls")
    return numbered(history_df, STATION_KEY, ["valid_from"], "version_no").select(
        "location_id",
        col("version_no").cast("int"),
        *STATION_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "polls",
    )


def join_location_as_of(
    latest_polls: DataFrame, location_polls: DataFrame
) -> DataFrame:
    """Join each valid poll's pm25 to its station's latest known location at or before the fetch time.

    The as-of join unions polls and station snapshots into one timeline and forward-fills the location,
    which avoids pairing each poll with every snapshot of its station.
    """
    readings_df = filter_valid_polls(parse_latest(latest_polls)).select(
        *POLL_HEADER_SCHEMA.names, *parameter_columns(["pm25"])
    )
    location = struct(
        col("fetched_at").alias("described_at"),
        "country",
        "city",
        "longitude",
        "latitude",
    )
    locations_df = _get_station_versions(location_polls).select(
        "location_id", "fetched_at", location.alias("place")
    )
    timeline_df = deduplicate_polls(readings_df).unionByName(
        locations_df, allowMissingColumns=True
    )
    # Snapshots have a null poll_id here, so they sort before polls with the same timestamp.
    order_by = ["fetched_at", "poll_id"]
    filled_df = forward_fill(
        assign_slices(timeline_df, STATION_KEY, order_by),
        STATION_KEY,
        order_by,
        "place",
    )
    return filled_df.filter(col("poll_id").isNotNull()).select(
        *POLL_HEADER_SCHEMA.names, "pm25", "place.*"
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station's name, location and type, with its validity period."""
    return versions(Inputs(spark, data_dir).location_polls())


def polls_with_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll with its station's location as of the fetch time, unaffected by later relocations."""
    inputs = Inputs(spark, data_dir)
    return join_location_as_of(inputs.latest_polls(), inputs.location_polls())
