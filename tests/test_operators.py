"""Tests comparing the skew-safe operators with their naive equivalents."""

from __future__ import annotations

import itertools
import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    last,
    minute,
    row_number,
    spark_partition_id,
)

from brisa.operators import components, joins, sequences
from brisa.operators.joins import lookup_join
from brisa.operators.shapes import column_names, repartition_by_salted_range
from brisa.schemas import BIGINT, TIMESTAMP, build_schema
from tests.samples import at_hour, make_df, rows_of

EVENTS_SCHEMA = build_schema(key=BIGINT, time=TIMESTAMP, id=BIGINT, value=BIGINT)
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Return ordered rows with a hot key, a null key, tied timestamps, and long and short runs of equal values."""
    rng, rows = Random(1), []
    for key, count in ((1, 400), (2, 60), (3, 1), (None, 40)):
        value = None
        for seconds in sorted(rng.randrange(0, 900, 5) for _ in range(count)):
            value = (
                rng.choice([None, 1, 2])
                if rng.random() < (0.3 if seconds < 500 else 0.02)
                else value
            )
            rows.append(
                {
                    "key": key,
                    "time": at_hour(seconds / 3600),
                    "id": len(rows),
                    "value": value,
                }
            )
    return rows


@pytest.fixture(params=["a few even slices", "many small slices"])
def sliced(request, cramped, events):
    df = make_df(cramped, Random(2).sample(events, len(events)), EVENTS_SCHEMA)
    if request.param == "many small slices":
        return df.withColumn(sequences.SLICE_COLUMN, minute("time"))
    return sequences.assign_slices(df, ["key"], ORDER_COLUMNS)


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_match_single_window(cramped, events):
    df = make_df(cramped, events[::-1], EVENTS_SCHEMA)
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(ORDER_COLUMNS))
    )
    actual_df = sequences.numbered(df, ["key"], ORDER_COLUMNS, "place")
    assert rows_of(actual_df, "id", "place") == rows_of(expected_df, "id", "place")


def test_values_are_forward_filled_across_slices(sliced):
    expected_df = sliced.withColumn(
        "value",
        last("value", True).over(Window.partitionBy("key").orderBy(ORDER_COLUMNS)),
    )
    actual_df = sequences.forward_fill(sliced, ["key"], ORDER_COLUMNS, "value")
    assert rows_of(actual_df, "id", "value") == rows_of(expected_df, "id", "value")


def test_consecutive_runs_are_merged_across_slices(sliced, events):
    expected = set()
    for (key, value), run in itertools.groupby(
        events, key=lambda row: (row["key"], row["value"])
    ):
        ids = [row["id"] for row in run]
        next_ids = [
            row["id"] for row in events[ids[-1] + 1 : ids[-1] + 2] if row["key"] == key
        ]
        expected.add(
            (key, value, ids[0], ids[-1], next(iter(next_ids), None), sum(ids))
        )
    weighted_df = sliced.withColumn("weight", col("id"))
    runs_df = sequences.find_consecutive_runs(
        weighted_df, ["key"], ORDER_COLUMNS, ["value"], weight=F.sum
    )
    actual = rows_of(
        runs_df, "key", "state.value", "first.id", "last.id", "next.id", "weight"
    )
    assert set(actual) == expected and len(actual) == len(expected)


def test_ranked_values_give_exact_medians(cramped, events):
    rows = [{**row, "value": row["id"] ** 2 % 37} for row in events]
    ranked_df = sequences.rank_distinct_values(
        make_df(cramped, rows, EVENTS_SCHEMA), ["key"], "value"
    )
    medians_df = ranked_df.groupBy("key").agg(
        sequences.value_at_rank("value", ceil(col("total") / 2))
    )
    assert dict(rows_of(medians_df)) == {
        key: statistics.median_low(row["value"] for row in group)
        for key, group in itertools.groupby(rows, key=lambda row: row["key"])
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, events, how):
    facts_df = make_df(cramped, events, EVENTS_SCHEMA).repartition(7)
    lookup_rows = [
        {"key": key, "name": name} for name, key in enumerate([1, 1, 3, 4, None])
    ]
    lookup_df = make_df(cramped, lookup_rows, build_schema(key=BIGINT, name=BIGINT))
    assert rows_of(lookup_join(facts_df, lookup_df, ["key"], how)) == rows_of(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(cramped):
    facts_df = cramped.range(4_000, numPartitions=40).withColumn(
        "key", floor(col("id") / 10_000)
    )
    assert (
        max_partition_fraction(
            lookup_join(facts_df, cramped.range(3).toDF("key"), ["key"])
        )
        < 0.5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_inaccurate_counts_matches_unsalted_join(cramped, events, how):
    facts_df = make_df(cramped, events, EVENTS_SCHEMA).repartition(7)
    lookup_df = cramped.createDataFrame(
        [(1, 90), (3, 2), (4, 500), (None, 70)], "key bigint, count bigint"
    )
    assert rows_of(
        joins.salted_join(facts_df, lookup_df, ["key"], lookup_df, how)
    ) == rows_of(facts_df.join(lookup_df, "key", how))


def test_salted_join_with_precomputed_counts_distributes_hot_key(cramped):
    facts_df = cramped.range(4_000, numPartitions=40).withColumn(
        "key", floor(col("id") / 10_000)
    )
    counts_df = cramped.createDataFrame([(0, 4_000)], "key bigint, count bigint")
    assert (
        max_partition_fraction(
            joins.salted_join(
                facts_df, cramped.range(3).toDF("key"), ["key"], counts_df
            )
        )
        < 0.5
    )


def test_shard_size_grows_to_limit_hot_key_count(cramped, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FULL_SHARDS", 10)
    facts_df = cramped.range(6_000).selectExpr("if(id < 3000, -1, id % 100) AS key")
    assert rows_of(joins._hot_keys(facts_df, ["key"])) == [(-1, 5)]


def test_connected_components_converges_quickly_on_long_chain_and_large_star(
    cramped, monkeypatch
):
    chain = Random(6).sample(range(1_000), 1_000)
    iterations = []
    original_are_stars = components._are_stars
    monkeypatch.setattr(
        components,
        "_are_stars",
        lambda edges_df: iterations.append(1) or original_are_stars(edges_df),
    )
    edges = [
        *itertools.pairwise(chain),
        *((5_000, leaf) for leaf in range(2_000, 2_500)),
        (-7, -7),
        (-1, -2),
        (-2, -1),
    ]
    actual_df = components.connected_components(
        cramped.createDataFrame(edges, components.EDGE_SCHEMA)
    )
    expected = [(node, 0) for node in range(1, 1_000)] + [
        (node, 2_000) for node in [*range(2_001, 2_500), 5_000]
    ]
    assert rows_of(actual_df) == [(-1, -2), *expected] and len(iterations) <= 10


def test_salted_range_partitioning_distributes_duplicate_rows(cramped):
    duplicates_df = cramped.range(4_000, numPartitions=40).select(
        floor(col("id") / 10_000).alias("key")
    )
    assert (
        max_partition_fraction(repartition_by_salted_range(duplicates_df, ["key"]))
        < 0.5
    )


def test_column_limit_is_enforced_only_when_configured(spark):
    assert len(column_names(spark.range(10_001))) == 10_001
    session = spark.newSession()
    session.conf.set("spark.brisa.maxColumns", "3")
    assert len(column_names(session.range(3))) == 3
    with pytest.raises(ValueError, match="more than 3 columns"):
        column_names(session.range(4))
