"""The daily report: one day's humidity and particulate readings, labelled by country."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brisa.functions.times import LOCAL_ZONE, is_within, today, utc_day_bounds
from brisa.operators.joins import lookup_join
from brisa.operators.polls import get_latest_measurements
from brisa.operators.stations import get_latest_stations, with_country_name
from brisa.schemas import REPORT_PARAMETERS, STATION_KEY
from brisa.sources.inputs import Inputs

# Default report date for the entry points.
EXAMPLE_DAY = dt.date(2024, 1, 15)

REPORT_COLUMNS = ("country", *REPORT_PARAMETERS)


def label_readings_by_country(
    measurements: DataFrame, stations: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Add the country to each measurement, returning one row per matching station row without aggregating."""
    readings = measurements.select("location_id", "date", *REPORT_PARAMETERS)
    readings_with_country = lookup_join(
        readings, stations.select("location_id", "country"), STATION_KEY
    )
    return with_country_name(readings_with_country, country_names)


def report(
    measurements: DataFrame,
    stations: DataFrame,
    country_names: DataFrame,
    day: dt.date | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return readings labelled by country for one calendar day in ``zone``, defaulting to today."""
    day_filter = is_within("date", *utc_day_bounds(day or today(zone), zone))
    return label_readings_by_country(
        measurements.filter(day_filter), stations, country_names
    )


def build_report_from_inputs(inputs: Inputs, day: dt.date) -> DataFrame:
    """Build the report from input tables. Day-grain data uses UTC because it cannot be shifted to local time."""
    grain = inputs.grain()
    zone = LOCAL_ZONE if grain == "hour" else "UTC"
    return report(
        inputs.measurements(grain), inputs.stations(), inputs.country_names(), day, zone
    )


def build_report_from_polls(
    polls: DataFrame,
    registry: DataFrame,
    stations: DataFrame,
    country_names: DataFrame,
    day: dt.date,
) -> DataFrame:
    """Build one report row per station from its last valid poll of a UTC day and its latest metadata."""
    polls = polls.filter(is_within("fetched_at", *utc_day_bounds(day, "UTC")))
    readings = get_latest_measurements(
        polls, registry, STATION_KEY, "day", REPORT_PARAMETERS
    )
    station_countries = with_country_name(get_latest_stations(stations), country_names)
    return readings.join(station_countries, "location_id").select(
        "location_id", *REPORT_COLUMNS
    )


def daily_report(
    spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY
) -> DataFrame:
    """Build the report for one local day from the stored tables."""
    return build_report_from_inputs(Inputs(spark, data_dir), day).select(
        *REPORT_COLUMNS
    )


def day_grain_report(
    spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY
) -> DataFrame:
    """Build the report for one UTC day directly from the raw polls, with exactly one row per station."""
    inputs = Inputs(spark, data_dir)
    return build_report_from_polls(
        inputs.latest_polls(),
        inputs.registry(),
        inputs.stations(),
        inputs.country_names(),
        day,
    )
