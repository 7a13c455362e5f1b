"""Parse raw polls into station and measurement rows.

Parsing and pivoting run in the stage that reads the polls, so for large inputs only the response bodies
of quarantined polls are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    length,
    lit,
    max_by,
    reverse,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from brisa.functions.readings import parameter_columns
from brisa.functions.strict_json import with_parsed_json
from brisa.functions.times import day_of, hour_of, parse_time
from brisa.operators.joins import lookup_join
from brisa.operators.shapes import repartition_if_small
from brisa.schemas import (
    BIGINT,
    DOUBLE,
    MAX_TEXT_LENGTH,
    PARAMETERS,
    POLLS_SCHEMA,
    STATION_KEY,
    TEXT,
    build_schema,
)

# The service's two endpoints.
LOCATIONS = "locations"
LATEST = "latest"
ENDPOINTS = (LOCATIONS, LATEST)

# Sort key for selecting the latest poll; poll_id breaks timestamp ties.
POLL_ORDER = ("fetched_at", "poll_id")

_ITEM_SCHEMA = build_schema(parameter=TEXT, value=DOUBLE, unit=TEXT, lastUpdated=TEXT)
_LATEST_RESULT_SCHEMA = build_schema(measurements=ArrayType(_ITEM_SCHEMA))
_LOCATION_RESULT_SCHEMA = build_schema(
    id=BIGINT,
    name=TEXT,
    country=TEXT,
    city=TEXT,
    sensorType=TEXT,
    coordinates=build_schema(longitude=DOUBLE, latitude=DOUBLE),
    lastUpdated=TEXT,
)

_TIME_BUCKETS = {"hour": hour_of, "day": day_of}


def is_http_error() -> Column:
    """Check whether a poll received no response or a non-200 status code."""
    return ~col("status_code").eqNullSafe(200)


def _parse_polls(
    polls: DataFrame, result_schema: StructType
) -> tuple[DataFrame, Column, Column]:
    """Return the polls with a parsed ``_answer``, its first result, and the rejection reasons both endpoints share."""
    body = when(~is_http_error(), col("body"))
    parsed = with_parsed_json(
        repartition_if_small(polls, "poll_id"),
        "_answer",
        body,
        build_schema(results=ArrayType(result_schema)),
    )
    results = col("_answer.results")
    reason = (
        when(is_http_error(), "http_error")
        .when(col("_answer").isNull(), "malformed")
        .when(_is_empty(results), "empty_results")
    )
    return parsed, get(results, 0), reason


def _is_empty(values: Column) -> Column:
    return values.isNull() | (size(values) == 0)


def parse_latest(polls: DataFrame) -> DataFrame:
    """Add ``items`` (the first result's measurements) and a rejection ``reason`` for invalid polls.

    Item names and values are also added in reverse order, because the pivot needs the last item per name.
    """
    parsed, result, reason = _parse_polls(polls, _LATEST_RESULT_SCHEMA)
    items = result["measurements"]
    reason = reason.when(_is_empty(items), "no_measurements")
    reversed_columns = {
        "names_backwards": reverse(items["parameter"]),
        "values_backwards": reverse(items["value"]),
    }
    return parsed.withColumns(
        {"reason": reason, "items": items, **reversed_columns}
    ).drop("_answer")


def parse_locations(polls: DataFrame) -> DataFrame:
    """Add ``station`` (the first result as a station row) and a rejection ``reason`` for invalid polls."""
    parsed, result, reason = _parse_polls(polls, _LOCATION_RESULT_SCHEMA)
    last_updated = parse_time(result["lastUpdated"])
    station = struct(
        result["id"].alias("location_id"),
        result["name"].alias("name"),
        result["country"].alias("country"),
        result["city"].alias("city"),
        result["sensorType"].alias("sensor_type"),
        result["coordinates"]["longitude"].alias("longitude"),
        result["coordinates"]["latitude"].alias("latitude"),
        last_updated.alias("last_updated"),
    )
    max_field_length = greatest(
        *(length(result[field]) for field in ("name", "country", "city", "sensorType"))
    )
    has_invalid_timestamp = result["lastUpdated"].isNotNull() & last_updated.isNull()
    reason = reason.when(result["id"].isNull(), "null_key")
    reason = reason.when(
        (max_field_length > MAX_TEXT_LENGTH) | has_invalid_timestamp, "invalid_value"
    )
    return parsed.withColumns({"reason": reason, "station": station}).drop("_answer")


def label_polls(
    endpoint: str, polls: DataFrame, registry: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Add each raw poll's rejection ``reason`` and its station's smallest registry ``label`` (null if none).

    The bodies of valid polls are dropped before the join; only the parsed ``extra_columns`` are retained.
    """
    parse = {LOCATIONS: parse_locations, LATEST: parse_latest}[endpoint]
    parsed = parse(polls).withColumn(
        "body", when(col("reason").isNotNull(), col("body"))
    )
    projected = parsed.select(
        lit(endpoint).alias("endpoint"), *POLLS_SCHEMA.names, "reason", *extra_columns
    )
    labels = registry.groupBy("location_id").agg(F.min("label").alias("label"))
    return lookup_join(projected, labels, STATION_KEY, "left", origin=polls)


def validate_polls(
    endpoint: str, polls: DataFrame, registry: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Apply :func:`label_polls` and set ``reason`` to ``unregistered`` for stations missing from the registry."""
    reason = when(col("label").isNull(), "unregistered").otherwise(col("reason"))
    return label_polls(endpoint, polls, registry, *extra_columns).withColumn(
        "reason", reason
    )


def filter_valid_polls(parsed: DataFrame) -> DataFrame:
    """Return the polls with no rejection reason."""
    return parsed.filter(col("reason").isNull())


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by ``poll_id``. Select the required columns before calling this."""
    return polls.dropDuplicates(["poll_id"])


def get_latest_polls(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full row of the latest poll for each key. Each task shuffles at most one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*POLL_ORDER))
    return df.groupBy(*keys).agg(latest_row.alias("_newest")).select(*keys, "_newest.*")


def station_columns() -> list[Column | str]:
    """Return a parsed poll's station columns, keyed by the id in the response body, plus ``POLL_ORDER``."""
    return ["station.*", *POLL_ORDER]


def measurement_columns(
    grain: str = "hour", parameters: Sequence[str] = PARAMETERS
) -> list[Column | str]:
    """Return a parsed poll's wide-format columns, keyed by requested station and fetch hour or day."""
    date = _TIME_BUCKETS[grain]("fetched_at").alias("date")
    return ["location_id", date, *parameter_columns(parameters), *POLL_ORDER]


def item_columns(grain: str = "hour") -> list[Column | str]:
    """Like :func:`measurement_columns`, but keep item names and values as arrays to pivot later."""
    return [*measurement_columns(grain, ()), "names_backwards", "values_backwards"]


def get_latest_measurements(
    polls: DataFrame,
    registry: DataFrame,
    keys: Sequence[str],
    grain: str = "hour",
    parameters: Sequence[str] = PARAMETERS,
) -> DataFrame:
    """Parse raw polls and return the latest valid wide-format row per key, for registered stations only."""
    measurements = filter_valid_polls(parse_latest(polls)).select(
        measurement_columns(grain, parameters)
    )
    registered_ids = registry.select("location_id").distinct()
    return (
        get_latest_polls(measurements, keys)
        .drop(*POLL_ORDER)
        .join(registered_ids, "location_id", "left_semi")
    )
