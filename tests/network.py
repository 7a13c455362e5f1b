"""Generate a small synthetic air quality network with learnable patterns and edge-case rows."""

from __future__ import annotations

import math
from random import Random

from tests.samples import measurement, station

TOWNS = 4
STATIONS_PER_TOWN = 16
DAYS = 12


def _generate_sensor_hour(
    rng: Random, location_id: int, hour: int, true_pm25: float
) -> list[dict]:
    level = true_pm25 * rng.lognormvariate(0, 0.15)
    row = measurement(
        location_id,
        hour,
        pm25=rng.choices([round(level, 1), None, -999.0, 0.0], [95, 3, 1.8, 0.2])[0],
        pm10=rng.choices(
            [round(1.7 * level * rng.lognormvariate(0, 0.05), 1), None, -1.0],
            [96, 2, 2],
        )[0],
        pm1=round(0.6 * level, 1) if location_id % 2 else None,
        humidity=rng.choices([rng.uniform(30, 90), None, 255.0, 1e7], [85, 10, 4, 1])[
            0
        ],
    )
    return [row] * rng.choices([1, 0, 3], [92, 5, 3])[0]


def generate_network_tables() -> dict[str, list[dict]]:
    """Generate tables for widely spaced towns, each with its own pollution baseline, weather and daily peak hour."""
    rng, stations, rows = Random(8), [], []
    for town in range(TOWNS):
        weather_factors = [rng.lognormvariate(0, 0.3) for _ in range(DAYS)]
        for station_index in range(STATIONS_PER_TOWN):
            location_id = 2**40 + len(stations)
            east_km = rng.uniform(0, 12)
            north_km = rng.uniform(0, 12)
            stations.append(
                station(
                    location_id,
                    500 * town + east_km,
                    north_km,
                    country=["XA", "xa", "", None][town],
                )
            )
            baseline = 8 * 2**town * math.exp(east_km / 20) * rng.lognormvariate(0, 0.1)
            for hour in range(0, 24 * DAYS, 1 if station_index else 6):
                diurnal_factor = math.exp(
                    0.5 * math.cos((hour - 6 * town) * math.tau / 24)
                )
                rows += _generate_sensor_hour(
                    rng,
                    location_id,
                    hour,
                    baseline * weather_factors[hour // 24] * diurnal_factor,
                )
    # Add a station with only zero readings, one with only nulls, and one missing from the station table.
    rows += [measurement(-1, hour, pm25=0.0, pm10=0.0) for hour in range(48)]
    rows += [measurement(-2, 5), measurement(-3, 5, pm25=9.0)]
    stations += [station(None), station(-1, longitude=999.0), station(-2), stations[0]]
    return {"locations": stations, "aq_measurements": rows}
