"""Loads with schema evolution: parameter columns come from the polls instead of the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from brisa.functions.readings import parameter_columns
from brisa.operators.polls import LATEST, POLL_ORDER, item_columns, get_latest_polls
from brisa.operators.shapes import column_names
from brisa.plans.loads.polled import screen_and_load, upsert_unless_outdated
from brisa.runtime import checkpoint_df
from brisa.schemas import MEASUREMENT_KEY, PARAMETERS, build_double_schema
from brisa.sources.inputs import Inputs
from brisa.sources.warehouse import Warehouse


def extract_parameter_names(polls: DataFrame) -> DataFrame:
    """Return one ``parameter`` row for each poll item with a non-null name."""
    names_df = polls.select(explode("names_backwards").alias("parameter"))
    return names_df.filter(col("parameter").isNotNull())


def is_valid_column_name() -> Column:
    """Check whether ``parameter`` is a lower-case identifier that does not collide with a key column."""
    name = col("parameter")
    return name.rlike(r"^[a-z][a-z0-9_]*\z") & ~name.isin(*MEASUREMENT_KEY)


def discover_parameters(polls: DataFrame) -> list[str]:
    """Return the parameter names in the polls that are valid column names, in order."""
    return [
        name
        for (name,) in column_names(
            extract_parameter_names(polls).filter(is_valid_column_name())
        )
    ]


def load_and_widen(warehouse: Warehouse, polls: DataFrame, registry: DataFrame) -> None:
    """Load measurements, adding a column for each parameter that the table does not have yet.

    Day partitions outside the batch are not rewritten, and read as null in the new columns.
    """
    table = warehouse.measurements

    def upsert_batch(polls_df: DataFrame) -> None:
        latest_df = checkpoint_df(get_latest_polls(polls_df, MEASUREMENT_KEY))
        parameters = discover_parameters(latest_df)
        batch_df = latest_df.select(
            *MEASUREMENT_KEY,
            *POLL_ORDER,
            struct(*parameter_columns(parameters)).alias("values"),
        )
        evolved_schema = table.widened_by(build_double_schema(parameters))
        upsert_unless_outdated(
            warehouse, table, warehouse.staged_measurements, batch_df, evolved_schema
        )

    warehouse.check_grain()
    screen_and_load(
        warehouse, LATEST, polls, registry, item_columns(warehouse.grain), upsert_batch
    )


def describe_columns(measurements: DataFrame) -> DataFrame:
    """Return each parameter column's non-null and null counts, its range, and whether it is undeclared."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(name not in PARAMETERS).alias("is_new"),
            count(name).alias("filled"),
            (count("*") - count(name)).alias("missing"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in measurements.columns
        if name not in MEASUREMENT_KEY
    )
    return measurements.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def widen_measurement_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polls into a copy of the measurement table with schema evolution, and profile its columns."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.measurements.append(inputs.measurements())
    load_and_widen(warehouse, inputs.latest_polls(), inputs.registry())
    return describe_columns(warehouse.measurements.read())
