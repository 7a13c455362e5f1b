"""PM2.5 alerts with hysteresis: separate open and close thresholds prevent flapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from brisa.functions.readings import parameter_columns
from brisa.operators.joins import lookup_join
from brisa.operators.polls import POLL_ORDER, parse_latest, filter_valid_polls
from brisa.operators.sequences import forward_fill, assign_slices, find_consecutive_runs
from brisa.runtime import checkpoint_df
from brisa.schemas import (
    BIGINT,
    DOUBLE,
    POLL_HEADER_SCHEMA,
    STATION_KEY,
    TIMESTAMP,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.base import LedgerJob

ALERT_OPEN_THRESHOLD = 55.0
ALERT_CLOSE_THRESHOLD = 35.0

_ALERTS_SCHEMA = build_schema(
    opening_poll_id=BIGINT,
    location_id=BIGINT,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    readings=BIGINT,
    peak_pm25=DOUBLE,
    last_poll=build_schema(fetched_at=TIMESTAMP, poll_id=BIGINT),
)


def _entries_to_readings(entries_df: DataFrame) -> DataFrame:
    """Convert each ledger entry to a reading with a count of one."""
    return entries_df.withColumns(
        {"readings": lit(1), "last_poll": struct(*POLL_ORDER)}
    )


def _alerts_to_readings(alerts_df: DataFrame) -> DataFrame:
    """Convert each alert to a synthetic reading that reopens it and carries its aggregates."""
    return alerts_df.selectExpr(
        "opening_poll_id AS poll_id",
        "location_id",
        "opened_at AS fetched_at",
        "peak_pm25 AS pm25",
        "readings",
        "last_poll",
    )


def detect_alerts(readings_df: DataFrame) -> DataFrame:
    """Detect alerts in each station's ``pm25`` readings, assuming none is open initially.

    A reading between the thresholds inherits the state of the last reading outside them. Rows may be
    pre-aggregated: ``readings`` is the number of readings in a row and ``last_poll`` is its latest poll.
    """
    alert_state = when(col("pm25") > ALERT_OPEN_THRESHOLD, True).when(
        col("pm25") < ALERT_CLOSE_THRESHOLD, False
    )
    sliced_df = assign_slices(readings_df, STATION_KEY, POLL_ORDER).withColumn(
        "alerted", alert_state
    )
    states_df = forward_fill(sliced_df, STATION_KEY, POLL_ORDER, "alerted")
    aggregations = {"readings": F.sum, "pm25": F.max, "last_poll": F.max}
    runs_df = find_consecutive_runs(
        states_df, STATION_KEY, POLL_ORDER, ["alerted"], **aggregations
    )
    return runs_df.filter("state.alerted").select(
        col("first.poll_id").alias("opening_poll_id"),
        "location_id",
        col("first.fetched_at").alias("opened_at"),
        col("next.fetched_at").alias("closed_at"),
        "readings",
        col("pm25").alias("peak_pm25"),
        "last_poll",
    )


class Pm25Alerts(LedgerJob):
    """Maintains the alert table, including when a late poll opens, splits or extends a past alert.

    An alert that closed before its station's earliest new reading is unchanged. Otherwise, if all its
    readings precede that one, it resumes from its stored aggregates regardless of age. An alert is
    recomputed from its start only when a late reading falls within it. Alerts are partitioned by close date.
    """

    name = "pm25_alerts"
    entry_schema = build_schema(POLL_HEADER_SCHEMA, pm25=DOUBLE)

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name, _ALERTS_SCHEMA, day_column="closed_at")

    def entries(self, polls_df: DataFrame) -> DataFrame:
        readings_df = filter_valid_polls(parse_latest(polls_df)).select(
            *POLL_HEADER_SCHEMA.names, *parameter_columns(["pm25"])
        )
        return readings_df.filter(col("pm25") >= 0)

    def fold(self, new_df: DataFrame, mark: int) -> None:
        if not self.table.exists():
            self.table.append(detect_alerts(_entries_to_readings(new_df)), mark)
            return
        min_fetched_at = new_df.agg(F.min("fetched_at")).first()[0]
        days = self.table.days(since=min_fetched_at.date())
        self.table.rewrite(
            days, lambda existing_df: self._corrected(existing_df, new_df), mark=mark
        )

    def _corrected(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        earliest_new_df = new_df.groupBy("location_id").agg(
            F.min(struct(*POLL_ORDER)).alias("start")
        )
        alerts_df = lookup_join(existing_df, earliest_new_df, STATION_KEY, "left")
        is_final = col("start").isNull() | (
            col("closed_at") < col("start.fetched_at")
        ).eqNullSafe(True)
        opening_poll = struct(
            col("opened_at").alias("fetched_at"),
            col("opening_poll_id").alias("poll_id"),
        )
        can_resume = (col("last_poll") < col("start")).eqNullSafe(True)
        invalidated_df = alerts_df.filter(~is_final & ~can_resume).select(
            "location_id", opening_poll.alias("start")
        )
        replay_starts_df = checkpoint_df(
            earliest_new_df.unionByName(invalidated_df)
            .groupBy("location_id")
            .agg(F.min("start").alias("start"))
        )

        min_fetched_at = replay_starts_df.agg(F.min("start.fetched_at")).first()[0]
        ledger_df = self.ledger.read(self.ledger.days(since=min_fetched_at.date()))
        readings_df = lookup_join(ledger_df, replay_starts_df, STATION_KEY).filter(
            struct(*POLL_ORDER) >= col("start")
        )
        replay_df = _alerts_to_readings(
            alerts_df.filter(~is_final & can_resume)
        ).unionByName(_entries_to_readings(readings_df.drop("start")))
        return (
            alerts_df.filter(is_final)
            .drop("start")
            .unionByName(detect_alerts(replay_df))
        )


def stream_pm25_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PM2.5 alerts in the available polls, with their open times and any close times."""
    return (
        Pm25Alerts(Warehouse.scratch(spark), Inputs(spark, data_dir))
        .drain()
        .drop("last_poll")
    )
