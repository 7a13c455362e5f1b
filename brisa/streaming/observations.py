"""Deduplicate sensor observations, which successive polls repeat and sometimes revise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    explode,
    get,
    hour,
    lit,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from brisa.functions.readings import last_index_of
from brisa.functions.times import parse_time
from brisa.operators.polls import POLL_ORDER, parse_latest, filter_valid_polls
from brisa.schemas import (
    BIGINT,
    DOUBLE,
    POLL_HEADER_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.base import LedgerJob

_OBSERVATION_KEY = ("location_id", "parameter", "observed_at")
_OBSERVATIONS_SCHEMA = build_schema(
    location_id=BIGINT,
    parameter=TEXT,
    observed_at=TIMESTAMP,
    value=DOUBLE,
    unit=TEXT,
    first_fetched_at=TIMESTAMP,
    polls=BIGINT,
    fetched_at=TIMESTAMP,
    poll_id=BIGINT,
)
_OBSERVATION_ITEM_SCHEMA = build_schema(
    of=build_schema(parameter=TEXT, observed_at=TIMESTAMP), value=DOUBLE, unit=TEXT
)


def _build_observation_item(item: Column) -> Column:
    observed_at = get(
        "times", array_position("time_texts", item["lastUpdated"]).cast("int") - 1
    )
    key = struct(item["parameter"].alias("parameter"), observed_at.alias("observed_at"))
    return struct(
        key.alias("of"), item["value"].alias("value"), item["unit"].alias("unit")
    )


def _merge_observations(observations: DataFrame) -> DataFrame:
    merged_df = observations.groupBy(*_OBSERVATION_KEY).agg(
        F.max(struct(*POLL_ORDER, "value", "unit")).alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("polls").alias("polls"),
    )
    return merged_df.select(*_OBSERVATION_KEY, "newest.*", "first_fetched_at", "polls")


class SensorObservations(LedgerJob):
    """Maintains one row per station, parameter and observation time, with the most recently polled value.

    The table is sub-partitioned by observation hour, so a stuck sensor triggers a rewrite of only that
    hour rather than the whole day.
    """

    name = "sensor_observations"
    entry_schema = build_schema(
        POLL_HEADER_SCHEMA, sightings=ArrayType(_OBSERVATION_ITEM_SCHEMA)
    )

    @property
    def table(self) -> Table:
        partitioning = {
            "day_column": "observed_at",
            "split_days_by": hour("observed_at"),
        }
        return self.warehouse.table(
            self.name, _OBSERVATIONS_SCHEMA, keys=_OBSERVATION_KEY, **partitioning
        )

    def entries(self, polls_df: DataFrame) -> DataFrame:
        # Items in a poll usually share a timestamp, so parse each distinct string only once. The
        # single-row explode stops the optimizer from inlining the parse into the per-item transform.
        valid_df = filter_valid_polls(parse_latest(polls_df)).withColumn(
            "time_texts", array_distinct("items.lastUpdated")
        )
        parsed_df = valid_df.withColumn(
            "times", explode(array(transform("time_texts", parse_time)))
        )
        return parsed_df.select(
            *POLL_HEADER_SCHEMA.names,
            transform("items", _build_observation_item).alias("sightings"),
        )

    def fold(self, new_df: DataFrame, mark: int) -> None:
        keyed_df = new_df.withColumn("listed", col("sightings.of"))
        exploded_df = keyed_df.select(
            *POLL_HEADER_SCHEMA.names,
            "listed",
            posexplode("sightings").alias("pos", "seen"),
        )
        deduplicated_df = exploded_df.filter(
            last_index_of(col("listed"), col("seen.of")) == col("pos")
        )
        observations_df = deduplicated_df.select(
            *POLL_HEADER_SCHEMA.names,
            "seen.of.*",
            "seen.value",
            "seen.unit",
            col("fetched_at").alias("first_fetched_at"),
            lit(1).alias("polls"),
        )
        self.table.merge(
            observations_df.dropna(subset=["parameter", "observed_at"]),
            _merge_observations,
            mark,
        )


def stream_sensor_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each observation in the available polls, using sensor event time."""
    return (
        SensorObservations(Warehouse.scratch(spark), Inputs(spark, data_dir))
        .drain()
        .drop(*POLL_ORDER)
    )
