"""Deduplicate tables that earlier loads appended to, leaving one row per key.

The retained row is always an existing row, never a merge of several. Each repair first logs how many
rows it will remove for each duplicate key, and then replaces the rows atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from brisa.functions.readings import count_true
from brisa.operators.stations import get_latest_stations
from brisa.runtime import run_concurrently
from brisa.schemas import BIGINT, MEASUREMENT_KEY, STATIONS_SCHEMA, build_schema
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse


def fullest_rows(measurements: DataFrame) -> DataFrame:
    """Return the most complete row per key. Ties go to the greatest values in column order, nulls lowest."""
    parameters = [name for name in measurements.columns if name not in MEASUREMENT_KEY]
    non_null_count = count_true(col(name).isNotNull() for name in parameters)
    best_row = F.max(struct(non_null_count.alias("_filled"), *parameters)).alias("_row")
    return (
        measurements.groupBy(*MEASUREMENT_KEY)
        .agg(best_row)
        .select(*MEASUREMENT_KEY, "_row.*")
        .drop("_filled")
    )


def get_null_id_stations_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for station rows with a null ``location_id``."""
    return warehouse.table("locations_without_id", STATIONS_SCHEMA)


def _write_duplicate_counts(warehouse: Warehouse, name: str, table: Table) -> Table:
    """Write the number of extra rows for each duplicate key of ``table`` to an audit table, and return it."""
    counts_df = (
        table.read().dropna(subset=list(table.keys)).groupBy(*table.keys).count()
    )
    duplicates_df = counts_df.select(
        *table.keys, (col("count") - 1).alias("removed")
    ).filter(col("removed") > 0)
    schema = build_schema(table.key_columns, removed=BIGINT)
    audit_table = warehouse.table(
        f"repairs/{name}", schema, keys=table.keys, day_column=table.day_column
    )
    audit_table.overwrite(duplicates_df)
    return audit_table


def _with_removed_count(table: Table, audit_table: Table) -> DataFrame:
    joined_df = table.read().join(audit_table.read(), list(table.keys), "left")
    return joined_df.withColumn("removed", coalesce("removed", lit(0)))


def deduplicate_stations(warehouse: Warehouse) -> DataFrame:
    """Keep each station's most recently updated row, and return the table with a ``removed`` count."""
    table = warehouse.stations
    quarantine = get_null_id_stations_table(warehouse)

    def quarantine_null_ids() -> None:
        # The mark records the source table's release number, so a restart does not append the rows again.
        source_release = table.releases.current().number
        if quarantine.releases.current().mark != source_release:
            quarantine.append(
                table.read().filter(col("location_id").isNull()), mark=source_release
            )

    audit_table, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_duplicate_counts(warehouse, "locations", table),
        quarantine_null_ids,
    )
    table.rewrite(
        None, lambda stored_df: get_latest_stations(stored_df).drop("versions")
    )
    return _with_removed_count(table, audit_table)


def deduplicate_measurements(warehouse: Warehouse) -> DataFrame:
    """Keep the most complete row per key, and return the table with a ``removed`` count.

    Only day partitions that contain duplicates are rewritten.
    """
    table = warehouse.measurements
    audit_table = _write_duplicate_counts(warehouse, "aq_measurements", table)
    if days := audit_table.days():
        table.rewrite(days, fullest_rows)
    return _with_removed_count(table, audit_table)


def repair_station_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the station table with one row per station, so that joins no longer fan out."""
    warehouse = Warehouse.scratch(spark)
    warehouse.stations.append(Inputs(spark, data_dir).stations())
    return deduplicate_stations(warehouse)


def repair_measurement_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the measurement table with one row per station and hour."""
    warehouse = Warehouse.scratch(spark)
    warehouse.measurements.append(Inputs(spark, data_dir).measurements())
    return deduplicate_measurements(warehouse)
