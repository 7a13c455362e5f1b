"""Sharding with Spark's native hash bucketing, which enables bucket pruning and shuffle-free joins.

The bucket ID is encoded in each file name's suffix. Spark only reads and writes bucketed files through
its catalog, so directories are registered as external tables. Dropping one does not delete its files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract
from pyspark.sql.types import StructField, StructType

_SHARDS_METADATA_KEY = "shards"


def compute_shard_id(bucket_columns: Sequence[str], shards: int) -> Column:
    """Compute a row's Spark bucket ID, which depends only on the column values and the shard count."""
    return pmod(F.hash(*bucket_columns), lit(shards))


def shard_id_from_filename() -> Column:
    """Extract the bucket ID from the name of a row's source file."""
    return regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")


def with_shard_metadata(
    schema: StructType, bucket_columns: Sequence[str], shards: int | None
) -> StructType:
    """Return ``schema`` with the shard count, if any, added to the metadata of the bucket columns."""

    def annotate_field(field: StructField) -> StructField:
        return StructField(
            field.name,
            field.dataType,
            metadata={**field.metadata, _SHARDS_METADATA_KEY: shards},
        )

    return StructType(
        [
            annotate_field(field) if field.name in bucket_columns and shards else field
            for field in schema
        ]
    )


def get_shard_count(schema: StructType) -> int | None:
    """Return the shard count recorded by :func:`with_shard_metadata`, if any."""
    return next(
        (
            field.metadata[_SHARDS_METADATA_KEY]
            for field in schema
            if _SHARDS_METADATA_KEY in field.metadata
        ),
        None,
    )


def save(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    bucket_columns: Sequence[str],
    sort_columns: Sequence[str],
    shards: int,
) -> None:
    """Write bucketed files to a new directory. Each file holds the sorted rows of a single shard."""
    table_name = f"brisa_{uuid.uuid4().hex}"
    writer.bucketBy(shards, *bucket_columns).sortBy(
        *(sort_columns or bucket_columns)
    ).saveAsTable(table_name, path=path)
    spark.sql(f"DROP TABLE {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    bucket_columns: Sequence[str],
    shards: int,
) -> DataFrame:
    """Read the data that :func:`save` wrote to ``folders``. The catalog keeps one table per distinct folder list."""
    table_name = f"brisa_{hashlib.sha256(repr((root, folders, schema)).encode()).hexdigest()[:32]}"
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}, _folder INT) USING parquet PARTITIONED BY (_folder)
        CLUSTERED BY ({", ".join(bucket_columns)}) INTO {shards} BUCKETS LOCATION {_quote_sql_string(root)}"""
    )
    if folders:
        partition_specs = (
            f"PARTITION (_folder = {index}) LOCATION {_quote_sql_string(path)}"
            for index, path in enumerate(folders)
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    return spark.table(table_name).drop("_folder")
