"""Report rows for a live dashboard, one per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa.functions.readings import parameter_columns
from brisa.functions.times import local_day
from brisa.operators.joins import lookup_join
from brisa.operators.polls import deduplicate_polls, parse_latest, filter_valid_polls
from brisa.operators.stations import get_latest_stations, with_country_name
from brisa.schemas import (
    DATE,
    POLL_HEADER_SCHEMA,
    REPORT_PARAMETERS,
    STATION_KEY,
    TEXT,
    build_double_schema,
    build_schema,
)
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse
from brisa.streaming.base import PollStreamJob


class ReportFeed(PollStreamJob):
    """Appends each valid poll from a known station once, with its country name, partitioned by local day."""

    name = "report_feed"

    @property
    def table(self) -> Table:
        schema = build_schema(
            POLL_HEADER_SCHEMA,
            build_schema(day=DATE, country=TEXT),
            build_double_schema(REPORT_PARAMETERS),
        )
        return self.warehouse.table(
            self.name, schema, keys=["poll_id"], day_column="day"
        )

    def process(self, batch_df: DataFrame) -> None:
        polls_df = batch_df.withColumn("day", local_day("fetched_at"))
        parameter_cols = parameter_columns(REPORT_PARAMETERS)
        readings_df = deduplicate_polls(
            filter_valid_polls(parse_latest(polls_df)).select(
                *POLL_HEADER_SCHEMA.names, "day", *parameter_cols
            )
        )
        country_codes_df = get_latest_stations(self.inputs.stations()).select(
            "location_id", "country"
        )
        report_df = with_country_name(
            lookup_join(readings_df, country_codes_df, STATION_KEY, origin=polls_df),
            self.inputs.country_names(),
        )
        self.table.insert_missing(report_df, origin=polls_df)


def stream_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available polls as report rows enriched with country names."""
    return ReportFeed(Warehouse.scratch(spark), Inputs(spark, data_dir)).drain()
