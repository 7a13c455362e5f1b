"""Deduplication and lookups for the station table, which may contain several rows per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from brisa.functions.geo import is_on_globe
from brisa.operators.joins import lookup_join

STATION_ATTRIBUTES = ("name", "country", "city", "sensor_type", "longitude", "latitude")


def get_latest_stations(stations: DataFrame) -> DataFrame:
    """Return the latest record for each station, with its number of stored ``versions``.

    Ties are broken by the greatest values of the other columns in table order, with null lowest, so the
    result is deterministic. Rows with a null ``location_id`` identify no station and are dropped.
    """
    latest_record = F.max(struct("last_updated", *STATION_ATTRIBUTES))
    return (
        stations.filter(col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(latest_record.alias("row"), count("*").alias("versions"))
        .select(
            "location_id",
            *(f"row.{name}" for name in STATION_ATTRIBUTES),
            "row.last_updated",
            "versions",
        )
    )


def get_geolocated_stations(stations: DataFrame) -> DataFrame:
    """Return the sensor type and position of each station whose latest record has valid coordinates."""
    geolocated_df = get_latest_stations(stations).filter(is_on_globe())
    return geolocated_df.select("location_id", "sensor_type", "longitude", "latitude")


def with_country_name(df: DataFrame, country_names: DataFrame) -> DataFrame:
    """Replace the code in ``country`` with its display name, leaving unmatched codes unchanged."""
    lookup_df = country_names.select("code", "name").toDF("country", "_display")
    joined_df = lookup_join(df, lookup_df, ["country"], "left")
    return joined_df.withColumn("country", coalesce("_display", "country")).select(
        df.columns
    )
