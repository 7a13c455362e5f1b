"""Tests for the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re

import pytest

from brisa.catalog import discover_entry_points
from brisa.operators import joins
from brisa.operators.joins import lookup_join
from brisa.operators.polls import measurement_columns, parse_latest, filter_valid_polls
from brisa.sources.inputs import Inputs
from brisa.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def well_split(spark):
    """Return a session that reads files in many splits to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_report_pushes_down_filters_and_prunes_columns_without_shuffle(
    well_split, data_dir, plan
):
    plan_text = plan(discover_entry_points()["daily_report"](well_split, data_dir))
    assert (
        "GreaterThanOrEqual(date,2024-01-15T03:00), LessThan(date,2024-01-16T03:00)"
        in plan_text
    )
    assert "temperature" not in plan_text and "hashpartitioning" not in plan_text


def test_dry_run_reads_only_staged_days(well_split, data_dir, plan):
    plan_text = plan(discover_entry_points()["merge_change_log"](well_split, data_dir))
    assert re.search(
        r"aq_measurements.parquet.*PushedFilters: \[.*GreaterThanOrEqual\(date,",
        plan_text,
    )


def test_polls_are_flattened_with_single_parse_and_no_shuffle(
    well_split, data_dir, plan
):
    plan_text = plan(
        filter_valid_polls(
            parse_latest(Inputs(well_split, data_dir).latest_polls())
        ).select(measurement_columns())
    )
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1


def test_top_ten_applies_partial_limit_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan(discover_entry_points()["worst_stations_daily"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "job", ["failure_streaks", "station_history", "polls_with_station_as_of"]
)
def test_all_windows_use_slice_column(spark, data_dir, plan, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        plan(discover_entry_points()[job](spark, data_dir)),
    )
    assert windows and all("_slice" in window for window in windows)


def test_lookup_is_broadcast_only_within_threshold(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "800")
    facts_df = session.range(1_000)
    assert "SortMergeJoin" not in plan(
        lookup_join(facts_df, facts_df.filter("id < 100"), ["id"])
    )
    assert "SortMergeJoin" in plan(
        lookup_join(facts_df, facts_df.filter("id < 101"), ["id"])
    )


def test_broadcast_size_estimate_uses_actual_string_lengths(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    keys_df = session.range(10_000).selectExpr("id % 20 AS id").distinct()
    assert joins.fits_broadcast(keys_df.selectExpr("id", "repeat('x', 50) AS label"))
    assert not joins.fits_broadcast(
        keys_df.selectExpr("id", "struct(repeat('x', 500)) AS label")
    )


def test_insert_missing_skips_size_estimation_and_hot_key_detection(
    cramped, data_dir, monkeypatch
):
    polls_df = (
        Inputs(cramped, data_dir)
        .latest_polls()
        .select("poll_id", "fetched_at")
        .distinct()
    )
    table = Warehouse.scratch(cramped).skipped_polls("latest")
    table.append(polls_df.filter("poll_id % 2 = 0"))
    for name in ("fits_broadcast", "_hot_keys"):
        monkeypatch.setattr(
            joins, name, lambda *_: pytest.fail("a pass before the join")
        )
    table.insert_missing(polls_df)
    assert table.read().count() == polls_df.count()
