"""Materialized daily statistics per station, updated incrementally from the measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from brisa.functions.times import LOCAL_ZONE, is_on_days, local_day
from brisa.operators.joins import upserted
from brisa.operators.series import list_local_days, compute_hourly_means
from brisa.operators.shapes import unpivot_parameters
from brisa.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MEASUREMENT_KEY,
    REPORT_PARAMETERS,
    TEXT,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse

_STATS_SCHEMA = build_schema(
    location_id=BIGINT,
    day=DATE,
    parameter=TEXT,
    hours=BIGINT,
    mean_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
)


def get_stats_table(warehouse: Warehouse) -> Table:
    """Return the daily statistics table, partitioned by local day."""
    return warehouse.table("station_daily_stats", _STATS_SCHEMA, day_column="day")


def compute_daily_stats(measurements: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the count, mean, min and max of the hourly means per station, local day and report parameter."""
    aggregates = (
        struct(
            count(name).alias("hours"),
            avg(name).alias("mean_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        ).alias(name)
        for name in REPORT_PARAMETERS
    )
    hourly_df = compute_hourly_means(measurements, *REPORT_PARAMETERS)
    daily_df = hourly_df.groupBy(
        "location_id", local_day("date", zone).alias("day")
    ).agg(*aggregates)
    stats_df = unpivot_parameters(daily_df, ["location_id", "day"], REPORT_PARAMETERS)
    return stats_df.select("location_id", "day", "parameter", "value.*").filter(
        col("hours") > 0
    )


def update_stats(
    warehouse: Warehouse,
    existing_df: DataFrame,
    batch_df: DataFrame,
    zone: str = LOCAL_ZONE,
) -> None:
    """Recompute statistics for only the local days affected by a measurement batch.

    ``existing_df`` is the measurement table either before or after the batch is upserted into it.
    """
    if affected_days := list_local_days(batch_df, zone):
        merged_df = upserted(
            existing_df.filter(is_on_days("date", affected_days, zone)),
            batch_df,
            MEASUREMENT_KEY,
        )
        get_stats_table(warehouse).rewrite(
            [str(day) for day in affected_days],
            lambda _: compute_daily_stats(merged_df, zone),
        )


def station_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the statistics of the measurement table, then update them for the staged batch."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    get_stats_table(warehouse).overwrite(compute_daily_stats(inputs.measurements()))
    update_stats(warehouse, inputs.measurements(), inputs.staged_measurements())
    return get_stats_table(warehouse).read()
