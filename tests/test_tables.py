from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from brisa.plans.loads.sharded import (
    join_by_station,
    read_station_rows,
    build_shard_index,
)
from brisa.plans.loads.staged import stage_and_upsert
from brisa.schemas import MEASUREMENTS_SCHEMA, STATIONS_SCHEMA
from brisa.sources.releases import ConcurrentWriteError
from brisa.sources.warehouse import Warehouse
from tests.samples import at_hour, make_df, measurement, rows_of, station
from tests.stops import InjectedFailure, stop_before_publishing

BATCH_COLUMNS = ("location_id", "date", "pm25")


def make_batch_df(spark, *records):
    return make_df(
        spark,
        [
            measurement(location_id, hour, pm25=value)
            for location_id, hour, value in records
        ],
        MEASUREMENTS_SCHEMA,
    )


@pytest.fixture
def table(spark, warehouse):
    warehouse.measurements.append(
        make_batch_df(spark, (1, -1, 1.0), (1, 0, 2.0), (1, 0, 3.0), (2, 0, 4.0))
    )
    return warehouse.measurements


def test_upsert_replaces_all_rows_for_matched_keys_and_preserves_other_partitions(
    spark, warehouse, table
):
    unaffected_files = table.read(["2024-01-14"]).inputFiles()
    stage_and_upsert(
        table,
        warehouse.staged_measurements,
        make_batch_df(spark, (1, 0, None), (3, 24, 5.0), (3, 24, 5.0)),
    )
    assert rows_of(table.read(), *BATCH_COLUMNS) == [
        (1, at_hour(-1), 1.0),
        (1, at_hour(0), None),
        (2, at_hour(0), 4.0),
        (3, at_hour(24), 5.0),
        (3, at_hour(24), 5.0),
    ]
    assert table.read(["2024-01-14"]).inputFiles() == unaffected_files
    assert [Path(path).name for path in table.releases.superseded()] == [
        "dt=2024-01-15"
    ]


def test_empty_batch_clears_staging_and_leaves_target_unchanged(
    spark, warehouse, table
):
    warehouse.staged_measurements.append(make_batch_df(spark, (9, 0, 9.0)))
    release_before = table.releases.current()
    stage_and_upsert(table, warehouse.staged_measurements, make_batch_df(spark))
    assert table.releases.current() == release_before
    assert warehouse.staged_measurements.read().isEmpty()


def test_upsert_does_not_match_null_keys(spark, warehouse):
    warehouse.stations.append(
        make_df(
            spark, [station(None, name="old"), station(1, name="old")], STATIONS_SCHEMA
        )
    )
    warehouse.stations.upsert(
        make_df(
            spark, [station(None, name="new"), station(1, name="new")], STATIONS_SCHEMA
        )
    )
    assert rows_of(warehouse.stations.read(), "location_id", "name") == [
        (None, "new"),
        (None, "old"),
        (1, "new"),
    ]


_BATCHES = st.lists(
    st.tuples(
        st.integers(1, 2), st.sampled_from([-1, 0, 30]), st.sampled_from([1.0, 2.0])
    ),
    max_size=6,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(_BATCHES, _BATCHES)
def test_upsert_is_idempotent_delete_and_insert(spark, existing_rows, staged_rows):
    table = Warehouse.scratch(spark).measurements
    table.append(make_batch_df(spark, *existing_rows))
    for _ in range(2):
        table.upsert(make_batch_df(spark, *staged_rows))
    unmatched_rows = [
        row
        for row in existing_rows
        if row[:2] not in {staged_row[:2] for staged_row in staged_rows}
    ]
    assert rows_of(table.read(), *BATCH_COLUMNS) == sorted(
        (location_id, at_hour(hour), value)
        for location_id, hour, value in unmatched_rows + staged_rows
    )


def test_append_resolves_columns_by_name_without_rewriting_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.append(
        make_batch_df(spark, (2, 0, 4.0)).select("pm25", "date", "location_id")
    )
    assert (
        rows_of(table.read().filter("location_id = 2"), *BATCH_COLUMNS, "voc")
        == [(2, at_hour(0), 4.0, None)] * 2
    )
    assert files_before < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="no column named no2"):
        table.append(make_batch_df(spark).withColumn("no2", lit(1.0)))


def test_incremental_read_skips_earlier_batches_and_includes_undated_rows(
    spark, warehouse
):
    table = warehouse.measurements
    undated_df = make_batch_df(spark, (7, 0, 7.0)).drop("date")
    table.append_batch(make_batch_df(spark, (1, 0, 1.0)), 2)
    table.append_batch(undated_df, 9)
    table.append_batch(make_batch_df(spark, (2, 0, 2.0), (3, 30, 3.0)), 11)
    table.append_batch(undated_df.withColumn("pm25", lit(8.0)), 11)
    assert rows_of(table.read(table.batches_from(9)), "pm25") == [
        (2.0,),
        (3.0,),
        (7.0,),
        (8.0,),
    ]
    assert rows_of(table.read(table.batches_from(10)), "pm25") == [
        (2.0,),
        (3.0,),
        (8.0,),
    ]
    assert (table.mark(), table.batches_from(12), table.days()) == (
        11,
        [],
        ["2024-01-15", "2024-01-16", "undated"],
    )
    assert rows_of(
        table.missing(make_batch_df(spark, (1, 0, 9.0), (2, 0, 9.0), (4, 0, 4.0))),
        "pm25",
    ) == [(4.0,)]


def test_rejects_batches_that_are_out_of_order_or_follow_unnumbered_appends(
    spark, warehouse
):
    table = warehouse.measurements
    table.append_batch(make_batch_df(spark, (1, 0, 1.0)), 5)
    with pytest.raises(ValueError, match="later than 4"):
        table.append_batch(make_batch_df(spark, (2, 0, 2.0)), 4)
    table.append(make_batch_df(spark, (3, 0, 3.0)))
    with pytest.raises(ValueError, match="numbered batches"):
        table.append_batch(make_batch_df(spark, (4, 0, 4.0)), 6)
    with pytest.raises(ValueError, match="numbered batches"):
        table.batches_from(5)
    assert (table.mark(), rows_of(table.read(), "pm25")) == (5, [(1.0,), (3.0,)])


def test_failed_append_commits_no_rows(spark, table):
    rows_before = rows_of(table.read())
    batch_df = make_batch_df(spark, *((i, i, 1.0) for i in range(40))).repartition(4)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            batch_df.withColumn(
                "voc", when(col("location_id") == 39, raise_error("made-up failure"))
            )
        )
    with stop_before_publishing("aq_measurements"), pytest.raises(InjectedFailure):
        table.append(batch_df)
    assert rows_of(table.read()) == rows_before


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_batch_df(spark, (9, 0, 9.0)))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_concurrent_write_rejects_second_commit(spark, table):
    def simulate_concurrent_append(existing_df):
        table.append(make_batch_df(spark, (9, 0, 9.0)))
        return existing_df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(None, simulate_concurrent_append)
    assert table.read().count() == 5


def test_create_if_absent_preserves_rows_and_recreate_restores_declared_schema(table):
    projected_df = table.read().select(*BATCH_COLUMNS)
    table.overwrite(projected_df, projected_df.schema)
    table.create_if_absent()
    assert (table.read().count(), table.read().columns) == (4, list(BATCH_COLUMNS))
    table.recreate()
    assert table.read().isEmpty() and table.schema() == MEASUREMENTS_SCHEMA


def test_read_between_prunes_partitions_outside_range(table):
    df = table.read_between(at_hour(-24), at_hour(0))
    assert rows_of(df, *BATCH_COLUMNS) == [(1, at_hour(-1), 1.0)]
    assert all("dt=2024-01-14" in path for path in df.inputFiles())


def test_large_day_is_range_partitioned_by_station_and_splits_hot_key(spark, tmp_path):
    session, hot_key = spark.newSession(), 150
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    skewed_df = make_batch_df(
        session,
        *(
            (location_id, hour, 1.0)
            for hour in range(23, -1, -1)
            for location_id in [*range(300), *[hot_key] * 150]
        ),
    )
    Warehouse(session, str(tmp_path)).measurements.append(skewed_df.repartition(16))
    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert len(files) > 4 and all(
        file["date"] == sorted(file["date"]) for file in files
    )
    assert all(
        max(file["location_id"]) <= min(next_file["location_id"])
        for file, next_file in pairwise(files)
    )
    assert sum(hot_key in file["location_id"] for file in files) >= 3


def test_daily_partition_can_be_split_by_hour_and_merged_back(spark, table):
    hourly_table = replace(table, split_days_by=F.hour("date"))
    hourly_table.upsert(make_batch_df(spark, (1, 0, 5.0), (1, 1, 6.0), (1, 12, 7.0)))
    assert sorted(table.releases.current().folders) == [
        "2024-01-14",
        "2024-01-15.0",
        "2024-01-15.1",
        "2024-01-15.12",
    ]
    assert (
        table.days() == ["2024-01-14", "2024-01-15"]
        and table.read(["2024-01-15.1"]).count() == 1
    )
    table.upsert(make_batch_df(spark, (1, 12, 8.0)))
    assert sorted(table.releases.current().folders) == table.days()
    assert rows_of(table.read(["2024-01-15"]), "pm25") == [
        (4.0,),
        (5.0,),
        (6.0,),
        (8.0,),
    ]


def test_sharding_persists_across_upserts_and_sessions_prunes_reads_and_avoids_shuffles(
    spark, cramped, tmp_path, capsys
):
    initial_warehouse = Warehouse(spark, str(tmp_path), shards=4)
    stations_df = make_df(
        spark,
        [station(location_id) for location_id in [*range(40), None]],
        STATIONS_SCHEMA,
    )
    initial_warehouse.take_in(
        stations_df,
        make_batch_df(
            spark,
            *(
                (location_id, hour, 1.0)
                for hour in (30, 2, 1)
                for location_id in range(40)
            ),
        ),
    )
    shard_by_station = dict(
        rows_of(build_shard_index(initial_warehouse), "location_id", "shard")
    )

    reopened_warehouse = Warehouse(cramped, str(tmp_path))
    reopened_warehouse.stations.upsert(
        make_df(cramped, [station(7, name="renamed")], STATIONS_SCHEMA)
    )
    reopened_warehouse.measurements.upsert(
        make_batch_df(cramped, (7, 1, 2.0), (7, 0, 3.0))
    )
    assert rows_of(
        build_shard_index(reopened_warehouse), "location_id", "shard"
    ) == sorted(shard_by_station.items())
    assert len(shard_by_station) == 40 and set(shard_by_station.values()) == {
        0,
        1,
        2,
        3,
    }
    assert join_by_station(reopened_warehouse).count() == 121
    join_by_station(reopened_warehouse).explain()
    assert "Exchange" not in capsys.readouterr().out
    for path in reopened_warehouse.measurements.read().inputFiles():
        dates = pq.ParquetFile(path.removeprefix("file://")).read()["date"].to_pylist()
        assert dates == sorted(dates)

    # Intentionally corrupt the other shards' files so the test fails if any of them is read.
    for path in set(tmp_path.rglob("*.parquet")) - set(
        tmp_path.rglob(f"*_{shard_by_station[7]:05d}.c*.parquet")
    ):
        path.write_bytes(b"spoilt")
    station_df, measurements_df = read_station_rows(reopened_warehouse, 7)
    assert (
        rows_of(station_df, "name") == [("renamed",)] and measurements_df.count() == 4
    )
