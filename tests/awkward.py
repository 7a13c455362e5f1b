"""Small edge-case input tables that are much dirtier than production data.

All data is synthetic, and the malformed strings are intentional. The data is skewed: one station
has a third of all polls and measurements.
"""

from __future__ import annotations

import datetime as dt
import json
from random import Random

from brisa.schemas import LOW_COST, PARAMETERS, REFERENCE_GRADE
from tests.samples import (
    at_hour,
    items_body,
    listed,
    measurement,
    poll,
    readings_body,
    station,
    station_body,
)

HOT_STATION_ID = 2**62 + 1
STATION_IDS = [HOT_STATION_ID, -5, 0, 1, 2, 3, 4, 5, 6, 2**40]
# 2024-03-10 02:00, which falls in the DST gap of the test session's time zone.
SKIPPED_HOUR = 55 * 24 + 2

_VALID_BODY = readings_body(pm25=1.0)
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"results"',
    "<html></html>",
    _VALID_BODY[:-2],
    _VALID_BODY + " x",
    _VALID_BODY + _VALID_BODY,
    _VALID_BODY + "]}",
    f"{_VALID_BODY},{_VALID_BODY}",
    f"[{_VALID_BODY}]",
    _VALID_BODY.replace('"', "'"),
    '{"results": [],}',
    '{"other": NaN}',
    _VALID_BODY + '],"x":[1',
    f'{_VALID_BODY}],"found":[{_VALID_BODY}',
    _VALID_BODY + ',{"_seal":"0"}],"x":[1',
    '{"results": {}}',
    '{"results": ""}',
    '{"results": [[]]}',
    '{"results": [1]}',
]
MISTYPED_READINGS = [
    items_body({"parameter": "pm25", "value": "12.5"}),
    items_body({"parameter": "pm25", "value": "NaN"}),
    items_body({"parameter": "pm25", "value": True}),
    items_body({"parameter": 25, "value": 1}),
    items_body({"parameter": "pm25", "unit": ["a"]}),
    items_body({"parameter": "pm25", "lastUpdated": {"utc": "x"}}),
    items_body({"parameter": "pm25"}, {"unit": False}),
    '{"results": [{"measurements": [{"parameter": "pm25"}]}, {"measurements": [{"unit": -1.5e3}]}]}',
    '{"results": [{"measurements": {}}]}',
]
MISTYPED_STATIONS = [
    station_body("1"),
    station_body(1.0),
    station_body(2**63),
    station_body(1, name=5),
    station_body(1, city={"name": "x"}),
    station_body(1, coordinates=[1, 2]),
    station_body(1, coordinates={"latitude": "1"}),
]
EMPTY_BODIES = [
    "{}",
    '{"results": null}',
    '\n{ "results" : [ ] }\n',
    '{"Results": [{"id": 1}], "damage": 1}',
]
EMPTY_RESULT_BODIES = [
    '{"results": [null]}',
    '{"results": [{}, {"id": 1, "measurements": [{}]}]}',
    items_body(),
]
VALID_TIMESTAMPS = [
    "2024-01-15T03:00:00",
    "2024-01-15T03:00:00Z",
    "2024-01-15T00:00:00-03:00",
    "2024-01-15T08:30:00.5+05:30",
    "2024-01-16T23:59:59.999999+23:59",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.25-00:45",
]
INVALID_TIMESTAMPS = [
    "",
    "2024",
    "2024-01-15",
    "2024-01-15 03:00:00",
    "2024-02-30T00:00:00",
    "2024-01-15T24:00:00",
    "2024-01-15T03:00:60",
    "2024-01-15T03:00:00.1234567",
    "2024-01-15T03:00:00+0300",
    "2024-01-15T03:00:00Z\n",
]
_COLLIDING_NAMES = [
    "date",
    "dt",
    "poll_id",
    "items",
    "row",
    "value",
    "parameter",
    "names_backwards",
]
_PARAMETER_NAMES = [
    *PARAMETERS,
    *_COLLIDING_NAMES,
    "no2",
    "PM25",
    "pm25 ",
    "pm2.5",
    "",
    "5",
    "o3\n",
    None,
]
_VALUES = [
    None,
    None,
    -999.0,
    -1.0,
    0.0,
    0.0005,
    12.5,
    35.0,
    36.0,
    55.0,
    56.0,
    80.25,
    255.0,
    1e7,
    0.1 + 0.2,
]
_TEXTS = [
    None,
    "",
    " Sur ",
    "sur",
    "Peñón",
    "Peñón",
    "￿",
    "🌿",
    "true",
    "[a]",
    "🌿" * 100,
]
_COUNTRIES = [
    None,
    "",
    "XA",
    "XA",
    "XA",
    "xa",
    "XA ",
    "XB",
    "Aurora & <Sur>",
    "QZ",
    "a\r\nb",
]


def _random_skewed_id(rng: Random) -> int:
    return HOT_STATION_ID if rng.random() < 1 / 3 else rng.choice(STATION_IDS)


def _generate_polls(
    rng: Random, count: int, make_valid_body, invalid_bodies: list[str | None]
) -> list[dict]:
    rows = []
    for poll_id in rng.sample(range(-count, 5 * count), count):
        hours = rng.choice([*range(-1, 6), 9, 23, 26, 27, 50, SKIPPED_HOUR])
        hours += rng.choice([0, 0, 1e-6, 0.25, 0.99])
        row = poll(
            poll_id,
            _random_skewed_id(rng),
            hours,
            make_valid_body() if rng.random() < 0.7 else rng.choice(invalid_bodies),
            status_code=rng.choice([200] * 12 + [None, 204, 500]),
            attempts=rng.randint(1, 3),
            landed_at=at_hour(hours) + dt.timedelta(hours=rng.choice([0, 0, 1, 3, 40])),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _sample_fields(rng: Random, **fields) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _generate_item(rng: Random) -> dict | None:
    item = _sample_fields(
        rng,
        parameter=rng.choice(["pm25", rng.choice(_PARAMETER_NAMES)]),
        value=rng.choice(_VALUES),
        unit=rng.choice([None, "", "µg/m³", "1", "c", " F", "Pa"]),
        lastUpdated=rng.choice(VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
    )
    return item if rng.random() < 0.95 else None


def _generate_station_body(rng: Random) -> str:
    if rng.random() < 0.6:
        return station_body(_random_skewed_id(rng), name="Plaza", country="XA")
    fields = _sample_fields(
        rng,
        name=rng.choice([*_TEXTS, "x" * 101]),
        country=rng.choice(_COUNTRIES),
        city=rng.choice(_TEXTS),
        sensorType=rng.choice([LOW_COST, None]),
        coordinates=rng.choice([None, {}, {"longitude": 181, "latitude": -0.5}]),
        lastUpdated=rng.choice(VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
    )
    return station_body(rng.choice([*STATION_IDS[:6], 77]), **fields)


def _generate_station_rows(rng: Random, location_ids: list[int | None]) -> list[dict]:
    return [
        station(
            location_id,
            rng.choice([0.0, 0.0, 0.9, 2.5, 4.9, 7.0]),
            name=rng.choice(_TEXTS),
            country=rng.choice(_COUNTRIES),
            city=rng.choice(_TEXTS[:4]),
            sensor_type=rng.choice([LOW_COST, LOW_COST, REFERENCE_GRADE]),
            last_updated=rng.choice([None, at_hour(0), at_hour(SKIPPED_HOUR)]),
        )
        for location_id in location_ids
    ]


def _generate_spatial_edge_cases(rng: Random) -> list[dict]:
    """Generate co-located, clustered and chained stations, plus polar, antimeridian and invalid coordinates."""
    locations = [station(0, 30.0)] * 15 + [
        station(0, 40 + rng.random() / 50, rng.random() / 50) for _ in range(20)
    ]
    locations += [
        station(0, rng.uniform(38, 46), rng.uniform(-2, 2)) for _ in range(60)
    ]
    locations += [station(0, 100 + 0.95 * step) for step in rng.sample(range(40), 40)]
    edge_coordinates = [
        (10, 90),
        (-170, 90),
        (60, 89.995),
        (180, 5),
        (-180, 5),
        (-179.995, 5),
        (181, 0),
        (0, None),
        (0, -91),
    ]
    locations += [
        {"longitude": longitude, "latitude": latitude}
        for longitude, latitude in edge_coordinates
    ]
    sensor_types = [REFERENCE_GRADE] + [LOW_COST] * 12 + [None]
    return [
        {
            **location,
            "location_id": 100 + index,
            "country": "XB",
            "sensor_type": rng.choice(sensor_types),
        }
        for index, location in enumerate(locations)
    ]


def _generate_measurements(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        values = {name: rng.choice(_VALUES) for name in PARAMETERS if name != "voc"}
        row = measurement(
            _random_skewed_id(rng),
            rng.choice([*range(-30, 28), SKIPPED_HOUR]),
            **values,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_history(rng: Random, edge_case_stations: list[dict]) -> list[dict]:
    dense_rows = [
        measurement(
            location_id,
            hour,
            pm25=rng.uniform(20, 70),
            humidity=rng.uniform(20, 90),
            pm1=float(hour // 9),
        )
        for location_id in STATION_IDS[:7]
        for hour in range(-110, -30)
        if rng.random() < 0.9
    ]
    sparse_rows = [
        measurement(station_row["location_id"], hour, pm25=float(rng.randrange(30)))
        for station_row in edge_case_stations
        for hour in (2, 3)
        if rng.random() < 0.8
    ]
    return (
        _generate_measurements(rng, 500)
        + dense_rows
        + sparse_rows
        + [measurement(9, 4)]
    )


def _generate_records(rng: Random) -> list[dict]:
    mixed_type_values = [
        None,
        1,
        2.5,
        1e-7,
        "3",
        "-4.50",
        "1e3",
        "41,5",
        "",
        "n/d",
        "5\n",
        True,
        [1],
        {"a": 1},
    ]
    records = [
        _sample_fields(
            rng,
            location_id=rng.choice(
                [HOT_STATION_ID, -5, 3, 3, "007", "-5", 1.0, 2**63, str(2**63), None]
            ),
            date=rng.choice(VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS + [5]),
            pm25=rng.choice(mixed_type_values),
            pm10=rng.choice(mixed_type_values[:6]),
        )
        for _ in range(200)
    ]
    records += [
        {},
        {
            "PM10": 1,
            "PM10_2": 2**63,
            "": False,
            "a.b `c`": None,
            "ß": 1.0,
            "SS": "x",
            "fields": {"a": []},
        },
    ]
    bodies = [*map(json.dumps, records), *MALFORMED_BODIES]
    rows = [
        {"record_id": record_id, "body": body} for record_id, body in enumerate(bodies)
    ]
    return rows + rows[::7]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    invalid_bodies = MALFORMED_BODIES + EMPTY_BODIES + EMPTY_RESULT_BODIES
    edge_case_stations = _generate_spatial_edge_cases(rng)
    history = _generate_history(rng, edge_case_stations)

    def generate_readings_body() -> str:
        return items_body(*(_generate_item(rng) for _ in range(rng.randint(1, 8))))

    return {
        "station_registry": listed(
            *STATION_IDS[:-2], HOT_STATION_ID, HOT_STATION_ID, 404
        ),
        "latest_payloads": _generate_polls(
            rng, 700, generate_readings_body, invalid_bodies + MISTYPED_READINGS
        ),
        "location_payloads": _generate_polls(
            rng,
            400,
            lambda: _generate_station_body(rng),
            invalid_bodies + MISTYPED_STATIONS,
        ),
        "api_responses": [
            {
                "location_id": location_id,
                "endpoint": endpoint,
                "attempt": attempt,
                "status_code": rng.choice([None, 200, 204, 503]),
                "body": rng.choice(MALFORMED_BODIES),
            }
            for location_id in STATION_IDS
            for endpoint in ("locations", "latest")
            for attempt in rng.sample(range(1, 6), 4)
        ],
        "measurement_records": _generate_records(rng),
        "locations": _generate_station_rows(
            rng,
            [
                *STATION_IDS[:-1],
                *STATION_IDS[:4],
                HOT_STATION_ID,
                HOT_STATION_ID,
                None,
                None,
            ],
        )
        + edge_case_stations,
        "locations_stg": _generate_station_rows(
            rng, [HOT_STATION_ID, HOT_STATION_ID, 1, 50, None]
        )
        * 2,
        "aq_measurements": history,
        "aq_measurements_stg": _generate_measurements(rng, 60)
        + history[::40]
        + [measurement(100, 2), measurement(8, 200)],
        "country_names": [
            {"code": "XA", "name": "Aurora & <Sur>"},
            {"code": "XB", "name": "Bahía"},
        ],
    }
