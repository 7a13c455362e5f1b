"""Load batches that are already tabular: append them, upsert them, or dry-run an upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from brisa.functions.readings import count_true
from brisa.functions.times import is_on_days
from brisa.operators.joins import semi_join
from brisa.operators.series import list_local_days
from brisa.schemas import MEASUREMENT_KEY, PARAMETERS
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse


def stage_and_upsert(
    target: Table, staging: Table, batch_df: DataFrame, schema: StructType | None = None
) -> list[str]:
    """Overwrite ``staging`` with ``batch_df``, upsert it into ``target``, and return the batch's days.

    Staging materializes the batch once, and its partition directories identify the target days to rewrite.
    If ``schema`` is given, the target evolves to that schema in the same step.
    """
    schema = target.widened_by(target.declared) if schema is None else schema
    days = staging.overwrite(batch_df, schema)
    if days:
        target.upsert(staging.read(), days, schema)
    return days


def describe_upsert(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the upsert action for each key of a measurement batch, and how many parameters would be lost."""
    pruned_df = stored_df.filter(
        is_on_days("date", list_local_days(batch_df, "UTC"), "UTC")
    )
    matched_df = semi_join(pruned_df, batch_df, MEASUREMENT_KEY)
    combined_df = matched_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    row_counts_df = combined_df.groupBy(*MEASUREMENT_KEY, *PARAMETERS).agg(
        count_if("is_new").alias("staged"), count_if(~col("is_new")).alias("stored")
    )
    is_staged = col("staged") > 0
    lost_flags = (
        (count(name) > 0) & (count(when(is_staged, col(name))) == 0)
        for name in PARAMETERS
    )
    action = (
        when(F.sum("stored") == 0, "insert")
        .when(bool_and(col("staged") == col("stored")), "unchanged")
        .otherwise("replace")
    )
    return row_counts_df.groupBy(*MEASUREMENT_KEY).agg(
        action.alias("action"),
        F.sum("staged").alias("staged_rows"),
        F.sum("stored").alias("stored_rows"),
        count_true(lost_flags).alias("lost_parameters"),
    )


def append_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the measurement table with the staged batch appended, without deduplication."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.scratch(spark).measurements
    table.create_if_absent()
    table.append(inputs.measurements())
    table.append(inputs.staged_measurements())
    return table.read()


def upsert_staged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the station table with the staged rows upserted by station id."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.stations.append(inputs.stations())
    stage_and_upsert(
        warehouse.stations, warehouse.staged_stations, inputs.staged_stations()
    )
    return warehouse.stations.read()


def upsert_staged_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the measurement table with the staged rows upserted by station and hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.measurements.append(inputs.measurements())
    stage_and_upsert(
        warehouse.measurements,
        warehouse.staged_measurements,
        inputs.staged_measurements(),
    )
    return warehouse.measurements.read()


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the measurement upsert, reporting whether each staged key is new, unchanged or replaced."""
    inputs = Inputs(spark, data_dir)
    return describe_upsert(inputs.measurements(), inputs.staged_measurements())
