"""Data quality checks on each station's hourly time series: gaps, flatlines and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    mode,
    struct,
    try_divide,
    when,
)

from brisa.functions.readings import valid_reading
from brisa.operators.series import station_hour_window, aggregate_by_station_hour
from brisa.operators.shapes import unpivot_parameters
from brisa.schemas import PARTICULATES, REPORT_PARAMETERS
from brisa.sources.inputs import Inputs

MIN_FLATLINE_LENGTH = 6
MIN_SERIES_LENGTH = 24
OUTLIER_THRESHOLD = 10.0


def find_gaps(measurements: DataFrame) -> DataFrame:
    """Find gaps between a station's hourly records that exceed its most common reporting interval."""
    intervals = aggregate_by_station_hour(measurements, rows=count("*")).select(
        "location_id",
        lag("date").over(station_hour_window()).alias("last_seen"),
        col("date").alias("resumed_at"),
        (col("hour") - lag("hour").over(station_hour_window())).alias("gap_hours"),
    )
    modal_interval = mode("gap_hours", deterministic=True).over(
        Window.partitionBy("location_id")
    )
    return intervals.withColumn("usual_step", modal_interval).filter(
        col("gap_hours") > col("usual_step")
    )


def find_flatlines(
    measurements: DataFrame, min_length: int = MIN_FLATLINE_LENGTH
) -> DataFrame:
    """Find runs of at least ``max(min_length, 2)`` identical hourly values. Missing values do not break a run."""
    hourly = aggregate_by_station_hour(
        measurements, **{name: F.max(name) for name in REPORT_PARAMETERS}
    )
    preceding_window, running_window = (
        station_hour_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0)
    )
    changes = hourly.withColumns(
        {
            f"{name}_changed": ~col(name).eqNullSafe(
                last(name, ignorenulls=True).over(preceding_window)
            )
            for name in REPORT_PARAMETERS
        }
    )

    def build_repeat_struct(name: str) -> Column:
        """Return the run's start time and value if the row repeats the previous value, otherwise null."""
        has_changed = col(f"{name}_changed")
        run_start = F.max(when(has_changed & col(name).isNotNull(), col("date"))).over(
            running_window
        )
        return when(
            ~has_changed,
            struct(run_start.alias("first_date"), col(name).alias("value")),
        ).alias(name)

    id_columns = ["location_id", "date"]
    repeats = unpivot_parameters(
        changes.select(*id_columns, *map(build_repeat_struct, REPORT_PARAMETERS)),
        id_columns,
        REPORT_PARAMETERS,
    )
    runs = (
        repeats.filter("value.value IS NOT NULL")
        .groupBy("location_id", "parameter", "value.first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.max("value.value").alias("value"),
            (count("*") + 1).alias("hours"),
        )
    )
    return runs.filter(col("hours") >= min_length)


def find_outliers(
    measurements: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find hourly particulate values more than ``threshold`` median absolute deviations from the series median."""
    series_window = Window.partitionBy("location_id", "parameter")

    def lower_median(expression: str) -> Column:
        return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {expression})").over(
            series_window
        )

    # Repartition by station before unpivoting, so each hour is shuffled as one row instead of three.
    hourly = aggregate_by_station_hour(
        measurements, **{name: F.max(valid_reading(name)) for name in PARTICULATES}
    )
    scored_readings = (
        unpivot_parameters(
            hourly.repartition("location_id"), ["location_id", "date"], PARTICULATES
        )
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "median_value": lower_median("value"),
                "hours": count("*").over(series_window),
            }
        )
        .filter(col("hours") >= MIN_SERIES_LENGTH)
        .withColumn("deviation", lower_median("abs(value - median_value)"))
        .withColumn(
            "score", try_divide(col("value") - col("median_value"), "deviation")
        )
    )
    columns = (
        "location_id",
        "parameter",
        "date",
        "value",
        "median_value",
        "deviation",
        "score",
    )
    return scored_readings.filter(F.abs("score") > threshold).select(*columns)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's time series, relative to its usual polling interval."""
    return find_gaps(Inputs(spark, data_dir).measurements())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose value for a report parameter stays constant for several hours."""
    return find_flatlines(Inputs(spark, data_dir).measurements())


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find particulate readings that are outliers relative to their station's median."""
    return find_outliers(Inputs(spark, data_dir).measurements())
