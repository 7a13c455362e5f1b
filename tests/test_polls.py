"""Tests for poll validation and flattening. All bodies are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import datetime as dt
import json
from random import Random

import pytest

from brisa.operators.polls import (
    LATEST,
    get_latest_measurements,
    parse_latest,
    parse_locations,
    validate_polls,
    station_columns,
)
from brisa.schemas import MEASUREMENT_KEY, POLLS_SCHEMA, REGISTRY_SCHEMA
from tests import awkward
from tests.samples import (
    at_hour,
    make_df,
    items_body,
    listed,
    poll,
    readings_body,
    rows_of,
    station_body,
)


def make_polls_df(spark, bodies):
    return make_df(
        spark,
        [poll(poll_id, 1, 0, body) for poll_id, body in enumerate(bodies)],
        POLLS_SCHEMA,
    )


@pytest.mark.parametrize(
    ("parse", "bodies", "reason"),
    [
        (
            parse_latest,
            awkward.MALFORMED_BODIES + awkward.MISTYPED_READINGS,
            "malformed",
        ),
        (parse_latest, awkward.EMPTY_BODIES, "empty_results"),
        (parse_latest, awkward.EMPTY_RESULT_BODIES, "no_measurements"),
        (
            parse_latest,
            [
                items_body(None),
                items_body({"parameter": "5", "unit": "true", "lastUpdated": "{"}),
            ],
            None,
        ),
        (
            parse_locations,
            awkward.MALFORMED_BODIES + awkward.MISTYPED_STATIONS,
            "malformed",
        ),
        (
            parse_locations,
            [*awkward.EMPTY_RESULT_BODIES, station_body(None, name="x" * 101)],
            "null_key",
        ),
        (
            parse_locations,
            [station_body(1, city="x" * 101), station_body(1, lastUpdated="")],
            "invalid_value",
        ),
        (
            parse_locations,
            [
                station_body(2**63 - 1),
                station_body(1, name="🌿" * 100, notes="x" * 999),
            ],
            None,
        ),
    ],
)
def test_parser_assigns_expected_skip_reason(spark, parse, bodies, reason):
    assert dict(
        rows_of(parse(make_polls_df(spark, bodies)), "body", "reason")
    ) == dict.fromkeys(bodies, reason)


def is_well_formed(body: str) -> bool:
    """Check the body's syntax and schema using Python's JSON parser as a reference implementation."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def matches_schema(value, schema) -> bool:
        if value is None:
            return True
        if isinstance(schema, dict):
            return isinstance(value, dict) and all(
                matches_schema(value.get(key), schema[key]) for key in schema
            )
        if isinstance(schema, list):
            return isinstance(value, list) and all(
                matches_schema(element, schema[0]) for element in value
            )
        return type(value) in schema

    try:
        payload = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return False
    item_schema = {
        "parameter": {str},
        "value": {int, float},
        "unit": {str},
        "lastUpdated": {str},
    }
    return payload is not None and matches_schema(
        payload, {"results": [{"measurements": [item_schema]}]}
    )


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng, bodies = Random(0), set()
    tokens = """{ "meta" : { "n" : [ 1 , "a" ] } , "results" : [ { "measurements" : [ { "parameter" : "pm25" ,
        "value" : 1.5 , "unit" : "ppm" } , null ] } , { "measurements" : [ { "lastUpdated" : "x" } ] } ] }""".split()
    fuzz_tokens = r"""{ } [ ] , : " ' {} [] null true NaN -Infinity 0 -0 01 1. .5 +1 1e5 1E+2 0x1 "" "1" "true" "[" "\x"
        "\u00e9" "\u12" /**/ # é 🌿 1,"other":2""".split() + [
        "",
        " ",
        "\n",
        "\f",
        "\0",
        "\ufeff",
        "\xa0",
        '"\t"',
    ]
    while len(bodies) < 5_000:
        mutated_tokens = list(tokens)
        for index in rng.sample(range(len(tokens) + 1), rng.randint(1, 2)):
            mutated_tokens[index : index + rng.randint(0, 1)] = [
                rng.choice(fuzz_tokens)
            ]
        bodies.add("".join(mutated_tokens))
    parsed_rows = rows_of(
        parse_latest(make_polls_df(spark, sorted(bodies))), "body", "reason"
    )
    accepted = {body for body, reason in parsed_rows if reason != "malformed"}
    assert accepted == set(filter(is_well_formed, bodies)) and len(accepted) > 100


def test_registration_and_status_are_validated_before_body(spark):
    valid_body = readings_body(pm25=1)
    polls = [
        poll(1, 9, 0, "{", status_code=500),
        poll(2, 1, 0, valid_body, status_code=None),
        poll(3, 1, 0, valid_body),
    ]
    validated_df = validate_polls(
        LATEST,
        make_df(spark, polls, POLLS_SCHEMA),
        make_df(spark, listed(1, 1), REGISTRY_SCHEMA),
    )
    assert rows_of(validated_df, "poll_id", "label", "reason") == [
        (1, None, "unregistered"),
        (2, "entry 0", "http_error"),
        (3, "entry 0", None),
    ]


def test_station_row_uses_id_from_body(spark):
    body = station_body(
        7,
        name=" Sur ",
        coordinates={"longitude": 200},
        lastUpdated="2023-01-01T20:00:00-03:00",
    )
    assert rows_of(
        parse_locations(make_polls_df(spark, [body])).select(station_columns())
    ) == [
        (
            7,
            " Sur ",
            None,
            None,
            None,
            200.0,
            None,
            dt.datetime(2023, 1, 1, 23),
            at_hour(0),
            0,
        )
    ]


def test_keeps_last_item_of_latest_poll_even_if_null(spark):
    items = [
        ("pm25", 1),
        ("pm10", 1),
        ("pm25", 3),
        ("pm10", None),
        ("PM25", 9),
        ("date", 9),
        ("pm1", -1),
    ]
    latest_body = items_body(
        *({"parameter": name, "value": value} for name, value in items), None
    )
    polls = [
        poll(9, 1, 0.1, readings_body(voc=5)),
        poll(1, 1, 0.5, readings_body(voc=6)),
        poll(2, 1, 0.5, latest_body),
    ]
    latest_df = get_latest_measurements(
        make_df(spark, polls, POLLS_SCHEMA),
        make_df(spark, listed(1), REGISTRY_SCHEMA),
        MEASUREMENT_KEY,
    )
    assert rows_of(latest_df, "date", "pm25", "pm10", "pm1", "voc") == [
        (at_hour(0), 3.0, None, -1.0, None)
    ]
