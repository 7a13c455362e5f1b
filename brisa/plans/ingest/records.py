"""Convert loosely typed JSON records to tables, using an inferred or a declared schema."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    forall,
    get,
    lit,
    nullif,
    posexplode_outer,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StructField, StructType, VariantType

from brisa.functions.strict_json import is_number_type, json_type, with_parsed_json
from brisa.functions.times import hour_of, parse_time
from brisa.operators.shapes import column_names, repartition_if_small
from brisa.runtime import cached, checkpoint_df, run_concurrently
from brisa.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    MEASUREMENTS_SCHEMA,
    PARAMETERS,
    RECORDS_SCHEMA,
    TEXT,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse

_FIELDS_TYPE = MapType(TEXT, VariantType())
_TYPES_BY_NAME = {
    "bigint": BIGINT,
    "double": DOUBLE,
    "boolean": BOOLEAN,
    "string": TEXT,
}
_CONFORMED_SCHEMA = build_schema(build_schema(record_id=BIGINT), MEASUREMENTS_SCHEMA)


def _parse_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``, a map of each key to its raw value; null unless the body is a complete JSON object."""
    return with_parsed_json(
        repartition_if_small(records, "record_id"), "fields", col("body"), _FIELDS_TYPE
    )


def _infer_columns(parsed_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each key, with non-null and missing counts."""
    entries_df = parsed_df.select(
        posexplode_outer("fields").alias("pos", "column_name", "value")
    )
    type_counts_df = entries_df.groupBy(
        "column_name", json_type(col("value")).alias("kind")
    ).agg(
        count("*").alias("values"),
        count_if(coalesce("pos", lit(0)) == 0).alias("records"),
    )
    value_type = nullif(col("kind"), lit("VOID"))
    data_type = (
        when(bool_and(value_type == "BIGINT"), "bigint")
        .when(bool_and(is_number_type(value_type)), "double")
        .when(bool_and(value_type == "BOOLEAN"), "boolean")
        .otherwise("string")
    )
    column_stats_df = checkpoint_df(
        type_counts_df.groupBy("column_name").agg(
            data_type.alias("data_type"),
            F.sum(when(value_type.isNotNull(), col("values")).otherwise(0)).alias(
                "filled"
            ),
            F.sum("records").alias("records"),
        )
    )
    record_count = column_stats_df.agg(F.sum("records")).first()[0] or 0
    named_df = column_stats_df.filter(col("column_name").isNotNull())
    return named_df.select(
        "column_name",
        "data_type",
        "filled",
        (record_count - col("filled")).alias("missing"),
    )


def _deduplicate_column_names(keys: Iterable[str]) -> dict[str, str]:
    """Map keys to unique column names. Spark ignores case, so ``PM10`` becomes ``PM10_2`` if ``pm10`` exists."""
    names, used_names = {}, set()
    for key in sorted(keys, key=lambda key: (key != key.lower(), key)):
        candidates = itertools.chain(
            [key], (f"{key}_{suffix}" for suffix in itertools.count(2))
        )
        names[key] = next(
            name
            for name in candidates
            if name and name.upper().casefold() not in used_names
        )
        used_names.add(names[key].upper().casefold())
    return names


def get_flattened_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`write_flattened_records`. Column metadata holds the source ``key``."""
    return warehouse.table("stacked_records", build_schema())


def write_flattened_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write the records as one table with a column for every key, and return the inferred schema.

    Schema inference uses all records, without sampling. Bodies that are not complete JSON objects are skipped.
    """
    with cached(
        _parse_fields(records).filter(col("fields").isNotNull()).select("fields")
    ) as parsed_df:
        schema_df = _infer_columns(parsed_df)
        types = {
            key: _TYPES_BY_NAME[name]
            for key, name in column_names(schema_df.select("column_name", "data_type"))
        }
        names = _deduplicate_column_names(types)
        schema = StructType(
            [
                StructField(names[key], types[key], metadata={"key": key})
                for key in names
            ]
        )
        columns = [
            try_element_at("fields", lit(key)).cast(types[key]).alias(names[key])
            for key in names
        ]
        if columns:
            get_flattened_table(warehouse).overwrite(parsed_df.select(columns), schema)
    return schema_df


def _parse_location_id(value: Column) -> Column:
    value_type = json_type(value)
    text = value.try_cast("string")
    is_integer = (value_type == "BIGINT") | (
        (value_type == "STRING") & text.rlike(r"^\d+\z")
    )
    return when(is_integer, text.try_cast("bigint"))


def _is_number_or_null(value: Column) -> Column:
    value_type = json_type(value)
    is_numeric_string = (value_type == "STRING") & value.try_cast("string").rlike(
        r"^-?\d+(\.\d+)?\z"
    )
    is_finite = F.abs(value.try_cast("double")) < float("inf")
    return (value_type == "VOID") | (
        (is_number_type(value_type) | is_numeric_string) & is_finite
    )


def cast_to_measurement_schema(records: DataFrame) -> DataFrame:
    """Add the measurement columns to each record, and a rejection ``reason`` if it cannot be cast."""

    def get_field(key: str) -> Column:
        return try_element_at("fields", lit(key))

    typed_df = _parse_fields(records).withColumns(
        {
            "location_id": _parse_location_id(get_field("location_id")),
            "date": get_field("date").try_cast("string"),
            "values": array(*map(get_field, PARAMETERS)),
        }
    )
    typed_df = typed_df.withColumn("date", parse_time(col("date")))
    reason = (
        when(col("fields").isNull(), "malformed")
        .when(col("location_id").isNull(), "invalid_location_id")
        .when(col("date").isNull(), "invalid_date")
        .when(~forall("values", _is_number_or_null), "invalid_parameter")
    )
    values = (
        get("values", index).try_cast("double").alias(name)
        for index, name in enumerate(PARAMETERS)
    )
    date = hour_of("date").alias("date")
    return typed_df.select(
        *RECORDS_SCHEMA.names, reason.alias("reason"), "location_id", date, *values
    )


def get_conformed_table(warehouse: Warehouse) -> Table:
    """Return the table of records that conform to the measurement schema."""
    return warehouse.table(
        "conformed_records", _CONFORMED_SCHEMA, keys=["record_id"], day_column="date"
    )


def get_rejected_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table, which holds each rejected record's body and rejection reason."""
    return warehouse.table(
        "rejected_records",
        build_schema(RECORDS_SCHEMA, reason=TEXT),
        keys=["record_id"],
    )


def write_conformed_and_rejected(warehouse: Warehouse, records: DataFrame) -> None:
    """Write each record exactly once, to either the conformed or the rejected table."""
    with cached(cast_to_measurement_schema(records)) as validated_df:

        def insert_records(table: Table, condition: Column) -> None:
            table.insert_missing(
                validated_df.filter(condition).select(*table.declared.names).distinct()
            )

        run_concurrently(
            warehouse.spark,
            lambda: insert_records(
                get_conformed_table(warehouse), col("reason").isNull()
            ),
            lambda: insert_records(
                get_rejected_table(warehouse), col("reason").isNotNull()
            ),
        )


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records into one table and return its inferred schema."""
    return write_flattened_records(
        Warehouse.scratch(spark), Inputs(spark, data_dir).records()
    )


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records cast to the measurement schema, and quarantine the rest."""
    warehouse = Warehouse.scratch(spark)
    write_conformed_and_rejected(warehouse, Inputs(spark, data_dir).records())
    return get_conformed_table(warehouse).read()
