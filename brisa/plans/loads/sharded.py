"""Shard index, lookups and joins for a warehouse whose storage is sharded by station."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from brisa.plans.loads.staged import stage_and_upsert
from brisa.runtime import get_int_setting, run_concurrently
from brisa.sources.inputs import Inputs
from brisa.sources.warehouse import Warehouse

DEFAULT_NUM_SHARDS = 16
MAX_PARALLEL_JOINS = 32


def build_shard_index(warehouse: Warehouse) -> DataFrame:
    """Return each station's shard, its row count in each table, and its measurement date range."""
    stations = warehouse.stations.read_with_shard().select(
        "location_id", "shard", lit(True).alias("describes")
    )
    measurements = warehouse.measurements.read_with_shard().select(
        "location_id", "shard", "date"
    )
    combined_df = stations.unionByName(measurements, allowMissingColumns=True).filter(
        col("location_id").isNotNull()
    )
    return combined_df.groupBy("location_id", "shard").agg(
        count("describes").alias("station_rows"),
        count_if(isnull("describes")).alias("measurement_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def read_station_rows(
    warehouse: Warehouse, location_id: int
) -> tuple[DataFrame, DataFrame]:
    """Read one station's rows from the station and measurement tables, scanning only its shard's files."""
    predicate = col("location_id") == location_id
    return warehouse.stations.read_sharded().filter(
        predicate
    ), warehouse.measurements.read_sharded().filter(predicate)


def join_by_station(
    warehouse: Warehouse, days: Collection[str] | None = None
) -> DataFrame:
    """Join the measurements for ``days`` (default: all) to their stations. Measurements are never shuffled.

    If the station table is too large to broadcast, the join runs with one task per shard. The days are
    therefore distributed round-robin across several joins, which also splits up skewed stations.
    """
    days, stations = (
        sorted(warehouse.measurements.days() if days is None else days),
        warehouse.stations.read_sharded(),
    )
    num_joins = min(len(days), MAX_PARALLEL_JOINS) or 1
    batches = (
        warehouse.measurements.read_sharded(days[offset::num_joins])
        for offset in range(num_joins)
    )
    return reduce(
        DataFrame.union,
        (batch_df.join(stations, "location_id") for batch_df in batches),
    )


def station_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables in ``spark.brisa.shards`` shards, upsert both staged batches, and return the shard index."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, shards=get_int_setting(spark, "shards", DEFAULT_NUM_SHARDS)
    )
    warehouse.take_in(inputs.stations(), inputs.measurements())
    run_concurrently(
        spark,
        lambda: stage_and_upsert(
            warehouse.stations, warehouse.staged_stations, inputs.staged_stations()
        ),
        lambda: stage_and_upsert(
            warehouse.measurements,
            warehouse.staged_measurements,
            inputs.staged_measurements(),
        ),
    )
    return build_shard_index(warehouse)
