"""DataFrame helpers for schema alignment, reshaping and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from brisa.runtime import get_int_setting

DEFAULT_ROWS_PER_TASK = 250_000


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name. Missing columns become null; unknown ones raise ValueError."""
    input_cols = set(df.columns)
    if unknown_cols := input_cols.difference(schema.names):
        raise ValueError(
            f"the table has no column named {', '.join(sorted(unknown_cols))}"
        )
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in input_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def column_names(names_df: DataFrame) -> list[Row]:
    """Collect the sorted distinct rows that will each become a column.

    There is no limit by default. Set ``spark.brisa.maxColumns`` to guard against a source that embeds data in
    its names. Exceeding the limit raises ValueError, because dropping columns would silently lose data.
    """
    distinct_df = names_df.distinct().orderBy(*names_df.columns)
    max_columns = get_int_setting(names_df.sparkSession, "maxColumns", 0)
    rows = distinct_df.take(max_columns + 1) if max_columns else distinct_df.collect()
    if max_columns and len(rows) > max_columns:
        raise ValueError(f"the data names more than {max_columns} columns")
    return rows


def unpivot_parameters(
    wide_df: DataFrame, id_cols: Sequence[str], parameters: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per ``parameter`` and its ``value``, including null values."""
    return wide_df.unpivot(list(id_cols), list(parameters), "parameter", "value")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input with too few partitions across all cores, ahead of expensive per-row work.

    Streams and inputs with enough partitions are returned unchanged, so large inputs avoid the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, key)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return ``spark.brisa.rowsPerTask``, the target number of rows for one task to group or sort."""
    return get_int_setting(spark, "rowsPerTask", DEFAULT_ROWS_PER_TASK)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that satisfies :func:`get_rows_per_task` and is a multiple of the core count.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory needed to aggregate them.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(
        math.ceil(row_count / get_rows_per_task(spark) / parallelism), 1
    )


def repartition_by_salted_range(
    df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ascending ``columns``, salting with the source partition ID to avoid skew from ties."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.repartitionByRange(*columns, "_origin").drop("_origin")


def sort_with_salt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort globally, keeping partitions balanced even when many rows share a sort key."""
    return repartition_by_salted_range(df, columns).sortWithinPartitions(*columns)
