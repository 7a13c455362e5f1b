"""Monitor ingestion health and station uptime as polls arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from brisa.functions.times import hour_of, hours
from brisa.operators.polls import is_http_error, parse_latest, filter_valid_polls
from brisa.schemas import BIGINT, BOOLEAN, POLL_HEADER_SCHEMA, TIMESTAMP, build_schema
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.base import LedgerJob

_ISSUE_COLUMNS = ("http_errors", "bad_bodies", "retried", "late_polls")
_COUNT_COLUMNS = ("polls", *_ISSUE_COLUMNS)


class IngestHealth(LedgerJob):
    """Counts polls and ingestion issues in one-hour windows that slide every 15 minutes."""

    name = "ingest_health"
    entry_schema = build_schema(
        POLL_HEADER_SCHEMA, **dict.fromkeys(_ISSUE_COLUMNS, BOOLEAN)
    )
    late_after_hours = 1

    @property
    def table(self) -> Table:
        schema = build_schema(
            window_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
        )
        return self.warehouse.table(self.name, schema, day_column="window_start")

    def entries(self, polls_df: DataFrame) -> DataFrame:
        return parse_latest(polls_df).select(
            *POLL_HEADER_SCHEMA.names,
            is_http_error().alias("http_errors"),
            (col("reason").isNotNull() & ~is_http_error()).alias("bad_bodies"),
            (col("attempts") > 1).alias("retried"),
            (col("landed_at") > col("fetched_at") + hours(self.late_after_hours)).alias(
                "late_polls"
            ),
        )

    def fold(self, new_df: DataFrame, mark: int) -> None:
        def sum_counts(counts_df: DataFrame) -> DataFrame:
            return counts_df.groupBy("window_start").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )

        window_start = F.window("fetched_at", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        new_counts_df = new_df.groupBy(window_start).agg(
            count("*").alias("polls"),
            *(count_if(name).alias(name) for name in _ISSUE_COLUMNS),
        )
        self.table.merge(new_counts_df, sum_counts, mark)


class UptimeSessions(LedgerJob):
    """Sessionizes each station's valid polls, allowing at most ``gap_hours`` between consecutive polls.

    Sessions are partitioned by end date, so a batch skips those that ended well before its polls.
    """

    name = "uptime_sessions"
    entry_schema = POLL_HEADER_SCHEMA
    gap_hours = 3

    @property
    def table(self) -> Table:
        schema = build_schema(
            location_id=BIGINT,
            first_fetched_at=TIMESTAMP,
            last_fetched_at=TIMESTAMP,
            polls=BIGINT,
        )
        return self.warehouse.table(self.name, schema, day_column="last_fetched_at")

    def entries(self, polls_df: DataFrame) -> DataFrame:
        return filter_valid_polls(parse_latest(polls_df)).select(
            *POLL_HEADER_SCHEMA.names
        )

    def fold(self, new_df: DataFrame, mark: int) -> None:
        # Polls in the same clock hour always share a session, so pre-aggregate by station and hour.
        hourly_df = new_df.groupBy(
            "location_id", hour_of("fetched_at").alias("hour")
        ).agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            count("*").alias("polls"),
        )
        lookback_start = new_df.agg(F.min("fetched_at")).first()[0] - dt.timedelta(
            hours=self.gap_hours
        )
        self.table.rewrite(
            self.table.days(since=lookback_start.date()),
            lambda existing_df: self._joined_up(
                existing_df.unionByName(hourly_df.drop("hour"))
            ),
            mark=mark,
        )

    def _joined_up(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each station's sessions that overlap or are at most ``gap_hours`` apart."""
        window = Window.partitionBy("location_id").orderBy("first_fetched_at")
        max_previous_end = F.max("last_fetched_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = sessions_df.withColumn(
            "apart", col("first_fetched_at") > max_previous_end + hours(self.gap_hours)
        )
        sessionized_df = flagged_df.withColumn(
            "session", count_if("apart").over(window)
        )
        merged_df = sessionized_df.groupBy("location_id", "session").agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.sum("polls").alias("polls"),
        )
        return merged_df.drop("session")


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTTP errors, invalid bodies, retried polls and late polls in sliding one-hour windows."""
    return IngestHealth(Warehouse.scratch(spark), Inputs(spark, data_dir)).drain()


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each station continuously delivered valid polls."""
    return UptimeSessions(Warehouse.scratch(spark), Inputs(spark, data_dir)).drain()
