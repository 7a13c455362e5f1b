"""Approximate quantiles and distinct counts from sketches, built in parallel and merged at a fixed cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from brisa.functions.times import day_of
from brisa.operators.joins import lookup_join
from brisa.operators.shapes import unpivot_parameters
from brisa.operators.stations import get_latest_stations
from brisa.schemas import (
    BIGINT,
    BINARY,
    DATE,
    PARAMETERS,
    PARTICULATES,
    STATION_KEY,
    TEXT,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# An approximate quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1_000
# HyperLogLog with 2**14 registers counts distinct stations with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_percentiles(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate quantiles of valid particulate values per country code. A null code means an unknown country."""
    countries_df = get_latest_stations(stations).select("location_id", "country")
    enriched_df = lookup_join(
        measurements.select("location_id", *PARTICULATES),
        countries_df,
        STATION_KEY,
        "left",
    )
    long_df = unpivot_parameters(enriched_df, ["country"], PARTICULATES).filter(
        col("value") >= 0
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return long_df.groupBy("country", "parameter").agg(
        count("*").alias("readings"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def get_activity_table(warehouse: Warehouse) -> Table:
    """Return the table of reading counts and HLL sketches of reporting stations per parameter and UTC day."""
    schema = build_schema(parameter=TEXT, day=DATE, readings=BIGINT, sketch=BINARY)
    return warehouse.table("daily_activity", schema, keys=["day"], sort_by=["day"])


def update_activity_summaries(warehouse: Warehouse, measurements: DataFrame) -> None:
    """Upsert daily summaries. ``measurements`` must contain complete days, as their summaries are replaced."""
    aggregates = (
        struct(
            count(name).alias("readings"),
            hll_sketch_agg(
                when(col(name).isNotNull(), col("location_id")), HLL_LG_CONFIG_K
            ).alias("sketch"),
        ).alias(name)
        for name in PARAMETERS
    )
    daily_df = measurements.groupBy(day_of("date").alias("day")).agg(*aggregates)
    get_activity_table(warehouse).upsert(
        unpivot_parameters(daily_df, ["day"], PARAMETERS).select(
            "parameter", "day", "value.*"
        )
    )


def _estimate_distinct_stations(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def estimate_active_between(
    warehouse: Warehouse, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Estimate distinct stations per parameter over an inclusive date range, using only the stored summaries."""
    daily_df = (
        get_activity_table(warehouse)
        .read()
        .filter(col("day").between(start_date, end_date))
    )
    return daily_df.groupBy("parameter").agg(
        _estimate_distinct_stations(col("sketch")).alias("stations")
    )


def estimate_active_by_day_and_week(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct stations per parameter for each day and the seven-day window ending on it."""
    active_df = get_activity_table(warehouse).read().filter(col("readings") > 0)
    exploded_df = active_df.withColumn("days_later", explode(sequence(lit(0), lit(6))))
    is_same_day = col("days_later") == 0
    totals_df = exploded_df.groupBy(
        "parameter", date_add("day", col("days_later")).alias("day")
    ).agg(
        F.max(when(is_same_day, col("readings"))).alias("readings"),
        F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("stations_day"),
        _estimate_distinct_stations(col("sketch")).alias("stations_week"),
    )
    return totals_df.filter(col("readings").isNotNull())


def approx_particulate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate particulate percentiles per country over the full history, for use in colour scales."""
    inputs = Inputs(spark, data_dir)
    return compute_percentiles(inputs.measurements(), inputs.stations())


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries and use them to estimate active stations per day and trailing week."""
    warehouse = Warehouse.scratch(spark)
    update_activity_summaries(warehouse, Inputs(spark, data_dir).measurements())
    return estimate_active_by_day_and_week(warehouse)
