"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

Built-ins such as ``date_trunc`` and ``to_timestamp`` convert through the session time zone and shift
timestamps that fall in its daylight-saving gaps. These expressions are independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

# Time zone that defines calendar days for the reports and the dashboard.
LOCAL_ZONE = "America/Buenos_Aires"

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^(?!0000)(\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_within(time: str, start: dt.datetime, end: dt.datetime) -> Column:
    """Check whether a timestamp is in ``[start, end)``, in a form that supports predicate pushdown."""
    return (col(time) >= timestamp_literal(start)) & (
        col(time) < timestamp_literal(end)
    )


def now() -> Column:
    """Return the query start time in UTC."""
    return timestamp_literal(dt.datetime(1970, 1, 1)) + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(F.now())


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr("INTERVAL 1 HOUR") * count


def day_of(time: Column | str) -> Column:
    """Return the date of a timestamp."""
    return _to_column(time).cast("date")


def start_of_day(time: Column | str) -> Column:
    """Truncate a timestamp to the day."""
    return day_of(time).cast("timestamp_ntz")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time) + hours(hour(time))


def _epoch_seconds(time: Column | str, zone: str = "UTC") -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``, as whole seconds since the epoch.

    ``from_utc_timestamp`` resolves the time zone once, whereas ``convert_timezone`` does so for every row.
    """
    seconds = unix_timestamp(time)
    return (
        seconds
        if zone == "UTC"
        else unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))
    )


def hour_number(time: Column | str, zone: str = "UTC") -> Column:
    """Return whole wall-clock hours since the epoch in ``zone``, for differences and window range frames."""
    return floor(_epoch_seconds(time, zone) / 3600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def local_hour(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) in ``zone`` for a UTC timestamp."""
    return pmod(hour_number(time, zone), 24).cast("int")


def local_day(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date in ``zone`` for a UTC timestamp."""
    return date_from_unix_date(floor(_epoch_seconds(time, zone) / 86_400).cast("int"))


def today(zone: str = LOCAL_ZONE) -> dt.date:
    """Return the current date in ``zone``."""
    return dt.datetime.now(ZoneInfo(zone)).date()


def utc_day_bounds(
    day: dt.date, zone: str = LOCAL_ZONE
) -> tuple[dt.datetime, dt.datetime]:
    """Return the inclusive start and exclusive end of a local day in UTC."""
    start, end = (
        dt.datetime.combine(date, dt.time(), ZoneInfo(zone))
        .astimezone(dt.UTC)
        .replace(tzinfo=None)
        for date in (day, day + dt.timedelta(days=1))
    )
    return start, end


def is_on_days(time: str, days: Iterable[dt.date], zone: str = LOCAL_ZONE) -> Column:
    """Check whether a timestamp falls on any of ``days`` in ``zone``, in a form that supports predicate pushdown."""
    bounds = (utc_day_bounds(day, zone) for day in days)
    predicates = [
        f"({time} >= TIMESTAMP_NTZ '{start}' AND {time} < TIMESTAMP_NTZ '{end}')"
        for start, end in bounds
    ]
    return expr(" OR ".join(predicates) or "false")


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|±hh:mm]`` to a UTC timestamp. Any other input yields null."""
    sign = substring(text, -6, 1)
    offset_hours, offset_minutes = (
        concat(sign, substring(text, start, 2)).try_cast("int") for start in (-5, -2)
    )
    offset = when(sign.isin("+", "-"), offset_hours * 60 + offset_minutes).otherwise(0)
    wall_clock = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    return wall_clock - expr("INTERVAL 1 MINUTE") * offset
