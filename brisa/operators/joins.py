"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from brisa.operators.shapes import quoted, get_rows_per_task
from brisa.runtime import checkpoint_df, get_int_setting

ROWS_PER_SHARD = 2_000_000
# Shard size grows so hot-key rows fill at most this many shards, which also bounds the number of hot keys.
MAX_FULL_SHARDS = 10_000


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in a row: one 8-byte word plus any variable-length content."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0)).cast("bigint")
    return (
        _estimate_value_bytes(value.cast("string"), StringType())
        if isinstance(kind, ArrayType | MapType)
        else lit(8)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits within the session's broadcast threshold.

    Spark greatly overestimates size after an aggregation or join, so an estimate above the threshold
    is checked against the actual data.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        threshold <= 0
        or rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    ):
        return threshold > 0
    row_bytes = sum(
        _estimate_value_bytes(col(quoted(field.name)), field.dataType)
        for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``facts`` table to ``lookup`` with an inner, left, left_semi or left_anti join.

    The lookup is broadcast if it fits, which avoids shuffling the facts. Otherwise a shuffle join is
    used, with the facts' hot keys salted. If the facts are expensive to compute, pass the upstream
    DataFrame that supplies their keys as ``origin`` to count the keys there instead.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return _join_with_salt(
        facts,
        lookup,
        list(keys),
        how,
        _hot_keys(facts if origin is None else origin, keys),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`lookup_join`, using the precomputed ``count`` of facts per key in ``key_counts``.

    This salts hot keys without an extra scan of the facts. Keys missing from ``key_counts`` are assumed rare.
    """
    return _join_with_salt(
        facts,
        lookup,
        list(keys),
        how,
        _compute_shard_counts(_filter_hot_keys(key_counts), keys),
    )


def split_off_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows whose key is null or fits in one task, and the hot-key rows (None if there are none)."""
    hot_key_counts = checkpoint_df(
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > get_rows_per_task(rows.sparkSession))
    )
    if hot_key_counts.isEmpty():
        return rows, None
    hot_keys = broadcast(hot_key_counts.select(*keys))
    return rows.join(hot_keys, list(keys), "left_anti"), rows.join(
        hot_keys, list(keys), "left_semi"
    )


def _get_rows_per_shard(rows: DataFrame) -> int:
    return get_int_setting(rows.sparkSession, "rowsPerShard", ROWS_PER_SHARD)


def _filter_hot_keys(key_counts: DataFrame) -> DataFrame:
    return key_counts.filter(col("count") > _get_rows_per_shard(key_counts))


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    return _compute_shard_counts(
        checkpoint_df(_filter_hot_keys(rows.groupBy(*keys).count())), keys
    )


def _compute_shard_counts(
    hot_key_counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Every key that overfills a shard of at least ``spark.brisa.rowsPerShard`` rows, and its ``_shards``."""
    if (total_rows := hot_key_counts.agg(F.sum("count")).first()[0]) is None:
        return None
    num_shards = ceil(
        col("count")
        / max(_get_rows_per_shard(hot_key_counts), total_rows / MAX_FULL_SHARDS)
    ).alias("_shards")
    return broadcast(
        hot_key_counts.select(*keys, num_shards).filter(col("_shards") > 1)
    )


def _join_with_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Salt each hot key's facts across its shards, replicate its lookup rows to every shard, and join."""
    if hot_keys is None:
        return facts.join(lookup, keys, how)
    num_shards = coalesce("_shards", lit(1))
    salted_facts = facts.join(hot_keys, keys, "left").withColumn(
        "_shard", spark_partition_id() % num_shards
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return (
        salted_facts.drop("_shards")
        .join(replicated_lookup.drop("_shards"), [*keys, "_shard"], how)
        .drop("_shard")
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key exists in ``other``. Null keys never match."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``other``, including rows with a null key."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti", origin)


def upserted(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``existing``: drop rows with a matching key, then append every batch row."""
    return anti_join(existing, batch, keys).unionByName(batch, allowMissingColumns=True)
