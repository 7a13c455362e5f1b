"""Spark helpers shared by the operators: document keys, staging tables and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    transform,
    xxhash64,
)

from brisa.operators.shapes import quoted
from brisa.runtime import written

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_COLUMNS = ("id", "tie")
# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_COPIES_PER_BATCH = 65_536


def key(*extra_keys: str) -> list[Column]:
    """Build the non-null ``KEY_COLUMNS``, which order and identify documents by id, text and ``extra_keys``."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(isnull("doc_id"), text_or_empty(), *extra_keys).alias("tie"),
    ]


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in the document text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a loop."""
    return transform(array(value), body)[0]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Spark's default is 64 MB, and the JVM and every Python worker, even an idle one, keep several copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def staged(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files.

    The staged table survives executor loss. Without the cleanup, a job's disk usage would be the sum of all
    its shuffles instead of the largest one.
    """
    configure_arrow_batch_size(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(df, options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Repartitioning with an explicit count stops Spark from coalescing partitions that are small but slow to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(columns: Sequence[str], name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _to_keyed_rows(docs: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    """Add the document key and alias the original columns by position to avoid name collisions."""
    return docs.select(
        *key(*extra_keys),
        *(col(quoted(name)).alias(f"_{i}") for i, name in enumerate(docs.columns)),
    )


def _restore_columns(docs: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    return [
        col(f"_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in exclude
    ]


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join ``annotations_df``, which must be unique on ``KEY_COLUMNS``. Unmatched documents get nulls."""
    new_columns = annotations_df.drop(*KEY_COLUMNS).columns
    return (
        _to_keyed_rows(docs, ())
        .join(annotations_df, list(KEY_COLUMNS), "left")
        .select(*_restore_columns(docs, new_columns), *new_columns)
    )


def copied(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, replacing that column with a zero-based ``copy`` index."""
    last_index = col(count_col) - 1
    batch_start = col("_first_copy")
    batch_starts = sequence(lit(0), last_index, lit(_COPIES_PER_BATCH))
    copy_indices = sequence(
        batch_start, least(batch_start + _COPIES_PER_BATCH - 1, last_index)
    )
    batched_df = df.filter(last_index >= 0).withColumn(
        "_first_copy", explode(batch_starts)
    )
    return batched_df.withColumn("copy", explode(copy_indices)).drop(
        "_first_copy", count_col
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows with a zero-based ``copy`` index, without sorting them in a single task."""
    return copied(df.groupBy(*df.columns).agg(count("*").alias("_times")), "_times")


def select_documents(
    docs: DataFrame, selection_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the documents that match ``selection_df`` on ``key(*extra_keys)``, each exactly ``copies`` times."""
    matched_df = (
        _to_keyed_rows(docs, extra_keys)
        .dropDuplicates(list(KEY_COLUMNS))
        .join(selection_df.select(*KEY_COLUMNS, "copies"), list(KEY_COLUMNS))
    )
    return copied(matched_df, "copies").select(*_restore_columns(docs))


def bounded_sample(df: DataFrame, hash_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, ordered by the uniformly distributed 64-bit hash in ``hash_col``.

    Rows are prefiltered by a hash threshold, so tasks emit few rows regardless of the input size.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(col(hash_col) <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(max_rows)
    )
