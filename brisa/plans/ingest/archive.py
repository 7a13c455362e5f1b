"""Archive raw polls as JSON Lines, so that any day can be replayed exactly as it was received."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brisa.functions.times import day_of
from brisa.operators.polls import ENDPOINTS
from brisa.operators.shapes import repartition_if_small
from brisa.runtime import run_concurrently
from brisa.schemas import POLLS_SCHEMA
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_archive_table(warehouse: Warehouse, endpoint: str) -> Table:
    """Return an endpoint's archive table, with one poll per line, partitioned by UTC fetch date."""
    return warehouse.table(
        f"archive/{endpoint}",
        POLLS_SCHEMA,
        keys=["poll_id"],
        day_column="fetched_at",
        file_format="json",
        options=_JSON_OPTIONS,
    )


def archive(warehouse: Warehouse, endpoint: str, polls: DataFrame) -> None:
    """Insert polls that are not yet archived, including invalid ones. Response bodies are not parsed."""
    get_archive_table(warehouse, endpoint).insert_missing(
        repartition_if_small(polls, "poll_id").distinct()
    )


def read_archive(
    warehouse: Warehouse, endpoint: str, day: dt.date | None = None
) -> DataFrame:
    """Read an endpoint's archived polls. If ``day`` is given, scan only that day's partition."""
    return get_archive_table(warehouse, endpoint).read(
        None if day is None else [str(day)]
    )


def payload_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the polls from both endpoints, then read back the full archive."""
    landing = Inputs(spark, data_dir).landing()
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        *(partial(archive, warehouse, name, landing.polls(name)) for name in ENDPOINTS),
    )
    locations_df, latest_df = (
        read_archive(warehouse, name).withColumn("endpoint", lit(name))
        for name in ENDPOINTS
    )
    day = day_of("fetched_at").alias("day")
    return locations_df.unionByName(latest_df).select(
        "endpoint", "poll_id", day, *POLLS_SCHEMA.names[1:]
    )
