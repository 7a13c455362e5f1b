"""Snapshots with one row per station and period, taking all values from the period's latest poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, max_by, struct

from brisa.functions.times import hours, start_of_day
from brisa.operators.polls import (
    POLL_ORDER,
    measurement_columns,
    get_latest_polls,
    parse_latest,
    filter_valid_polls,
)
from brisa.runtime import cached, run_concurrently
from brisa.schemas import (
    BIGINT,
    DAILY_MEASUREMENTS_SCHEMA,
    DATE,
    MEASUREMENT_KEY,
    MEASUREMENTS_SCHEMA,
    PARAMETERS,
    POLLS_SCHEMA,
    TIMESTAMP,
    build_double_schema,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.base import LedgerJob, PollStreamJob


class DailySnapshot(LedgerJob):
    """Maintains the latest poll and the poll count for each station and UTC day.

    A day closes ``grace_hours`` after it ends. Lateness is based on each poll's arrival time rather
    than a watermark, so the result does not depend on the order in which files are read.
    """

    name = "daily_snapshot"
    entry_schema = build_schema(
        DAILY_MEASUREMENTS_SCHEMA, fetched_at=TIMESTAMP, poll_id=BIGINT
    )
    grace_hours = 2

    @property
    def table(self) -> Table:
        base_schema = build_schema(
            location_id=BIGINT,
            date=DATE,
            polls=BIGINT,
            fetched_at=TIMESTAMP,
            poll_id=BIGINT,
        )
        return self.warehouse.table(
            self.name,
            build_schema(base_schema, build_double_schema(PARAMETERS)),
            day_column="date",
        )

    @property
    def late_polls(self) -> Table:
        """The table of raw polls that arrived after their day closed."""
        return self.warehouse.table(
            "late_polls", POLLS_SCHEMA, keys=["poll_id"], day_column="fetched_at"
        )

    def process(self, batch_df: DataFrame) -> None:
        is_late = col("landed_at") >= start_of_day("fetched_at") + hours(
            24 + self.grace_hours
        )
        process_batch = super().process
        run_concurrently(
            self.warehouse.spark,
            lambda: self.late_polls.insert_missing(batch_df.filter(is_late).distinct()),
            lambda: process_batch(batch_df.filter(~is_late)),
        )

    def entries(self, polls_df: DataFrame) -> DataFrame:
        return filter_valid_polls(parse_latest(polls_df)).select(
            measurement_columns("day")
        )

    def fold(self, new_df: DataFrame, mark: int) -> None:
        def merge_snapshots(snapshots_df: DataFrame) -> DataFrame:
            latest_poll = max_by(
                struct(*POLL_ORDER, *PARAMETERS), struct(*POLL_ORDER)
            ).alias("newest")
            merged_df = snapshots_df.groupBy(*MEASUREMENT_KEY).agg(
                F.sum("polls").alias("polls"), latest_poll
            )
            return merged_df.select(*MEASUREMENT_KEY, "polls", "newest.*")

        self.table.merge(new_df.withColumn("polls", lit(1)), merge_snapshots, mark)


class HourlySnapshot(PollStreamJob):
    """Maintains the latest poll for each station and hour, with no cutoff for late arrivals.

    Each row records its source poll and keeping the latest one is idempotent, so no ledger is needed.
    """

    name = "hourly_snapshot"

    @property
    def table(self) -> Table:
        schema = build_schema(MEASUREMENTS_SCHEMA, fetched_at=TIMESTAMP, poll_id=BIGINT)
        return self.warehouse.table(
            self.name, schema, day_column="date", split_days_by=hour("date")
        )

    def process(self, batch_df: DataFrame) -> None:
        with cached(
            filter_valid_polls(parse_latest(batch_df)).select(measurement_columns())
        ) as measurements_df:
            self.table.merge(
                measurements_df,
                lambda combined_df: get_latest_polls(combined_df, MEASUREMENT_KEY),
            )


def stream_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one snapshot per station and UTC day from the polls that arrived before the day closed."""
    return (
        DailySnapshot(Warehouse.scratch(spark), Inputs(spark, data_dir))
        .drain()
        .drop("poll_id")
    )


def stream_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one snapshot per station and UTC hour from all available polls."""
    return (
        HourlySnapshot(Warehouse.scratch(spark), Inputs(spark, data_dir))
        .drain()
        .drop(*POLL_ORDER)
    )
