"""Pair every document with the next one by id, with a single shuffle of the texts and no global window."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    from_json,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from brisa.llm.corpus import (
    KEY_COLUMNS,
    copied,
    key,
    staged,
    get_shuffle_partitions,
    text_or_empty,
)
from brisa.operators.joins import lookup_join
from brisa.operators.sequences import numbered


def _deduplicate_with_counts(df: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Return one row per key with its ``count``, shuffling only the texts of duplicate rows."""
    duplicate_keys = key_counts.filter(col("count") > 1)
    if duplicate_keys.isEmpty():
        return df.withColumn("count", lit(1))
    unique_rows = lookup_join(df, duplicate_keys, KEY_COLUMNS, "left_anti").withColumn(
        "count", lit(1)
    )
    return unique_rows.unionByName(
        lookup_join(df, duplicate_keys, KEY_COLUMNS).distinct()
    )


def _partition_boundaries(keys: DataFrame, max_partitions: int) -> list[dict[str, int]]:
    """Return the sorted lower bounds of up to ``max_partitions`` equal-sized range partitions."""
    ranked = numbered(keys, [], KEY_COLUMNS, "place")
    lower_bounds = ranked.filter(
        (col("place") - 1) % ceil(col("total") / max_partitions) == 0
    ).select(*KEY_COLUMNS)
    return [row.asDict() for row in sorted(lower_bounds.collect())]


def _partition_index(bounds: Column, num_partitions: int) -> Column:
    """Binary search for the index of the last bound that is less than or equal to the row's key."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step) <= struct(*KEY_COLUMNS), index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in range(num_partitions.bit_length(), -1, -1)]),
        lit(0),
        advance,
    )


def with_successors(
    docs: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and columns added by ``enrich``, plus the next document's as ``next_*``.

    The last document wraps around to the first. Null text becomes an empty string, and duplicate rows
    share the next distinct document. Other columns are dropped.

    Rows are range-partitioned by key, and each partition also gets a copy of the next partition's first document.
    """
    keyed = docs.select(*key(), "doc_id", text_or_empty().alias("text"))
    key_counts = staged(keyed.groupBy(*KEY_COLUMNS).count())
    starts = _partition_boundaries(
        key_counts.select(*KEY_COLUMNS), get_shuffle_partitions(docs)
    )
    num_partitions = max(len(starts), 1)
    bounds = from_json(lit(json.dumps(starts)), "array<struct<id:bigint,tie:bigint>>")

    assigned = _deduplicate_with_counts(keyed, key_counts).withColumn(
        "own", _partition_index(bounds, num_partitions)
    )
    is_first = get(bounds, "own") == struct(*KEY_COLUMNS)
    targets = when(
        is_first, array("own", pmod(col("own") - 1, lit(num_partitions)))
    ).otherwise(array("own"))
    partitioned = assigned.select(
        "*", posexplode(targets).alias("guest", "slice")
    ).repartitionById(num_partitions, "slice")

    enriched = enrich(partitioned)
    output_columns = ["doc_id", "text", *enriched.drop(*partitioned.columns).columns]
    window = Window.partitionBy("slice").orderBy("guest", *KEY_COLUMNS)
    next_columns = (
        lead(name).over(window).alias(f"next_{name}") for name in output_columns
    )
    paired = enriched.select(*output_columns, *next_columns, "guest", "count")
    return copied(paired.filter(col("guest") == 0), "count").drop("guest", "copy")
