"""Poll items in long format, preserving data that the wide table's fixed schema drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
)

from brisa.functions.readings import last_index_of
from brisa.operators.polls import deduplicate_polls, parse_latest, filter_valid_polls
from brisa.schemas import PARAMETERS, POLL_HEADER_SCHEMA
from brisa.sources.inputs import Inputs


def explode_readings(polls: DataFrame) -> DataFrame:
    """Explode valid polls into items with a non-null parameter. ``is_last`` flags the item a load would keep."""
    items_without_time = arrays_zip(
        "items.parameter", "items.value", "items.unit"
    ).alias("items")
    deduplicated_df = deduplicate_polls(
        filter_valid_polls(parse_latest(polls)).select(
            *POLL_HEADER_SCHEMA.names, items_without_time
        )
    )
    items_df = deduplicated_df.withColumn("names", col("items.parameter"))
    items_df = items_df.select(
        *POLL_HEADER_SCHEMA.names, "names", posexplode("items").alias("pos", "item")
    )
    is_last = last_index_of(col("names"), col("item.parameter")) == col("pos")
    return items_df.filter(col("item.parameter").isNotNull()).select(
        "poll_id",
        "pos",
        "location_id",
        "fetched_at",
        "item.parameter",
        "item.value",
        "item.unit",
        is_last.alias("is_last"),
    )


def profile_parameters_and_units(readings: DataFrame) -> DataFrame:
    """Profile each raw parameter and unit pair: whether it is declared, its counts, and first and last seen times."""
    return readings.groupBy("parameter", "unit").agg(
        col("parameter").isin(*PARAMETERS).alias("declared"),
        count("*").alias("item_count"),
        count_if(col("value").isNull()).alias("null_values"),
        count_distinct("location_id").alias("stations"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading from the service with its position in the poll, including undeclared parameters."""
    return explode_readings(Inputs(spark, data_dir).latest_polls())


def parameter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: parameters that the fixed schema drops and columns with mixed units."""
    return profile_parameters_and_units(
        explode_readings(Inputs(spark, data_dir).latest_polls())
    )
