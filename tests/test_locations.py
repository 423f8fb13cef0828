"""Tests for parsing geocoder responses and updating listing coordinates as new responses and snapshots arrive."""

import re
from decimal import Decimal
from random import Random

import pytest
from rooftally.operators import geocoding
from rooftally.operators.joins import BROADCAST_BYTES_CONF
from rooftally.sources.inputs import Inputs
from tests.support.jobs import get_formatted_plan
from tests.support.tables import (
    day,
    make_df,
    make_listing,
    read_table,
    values,
    write_tables,
)

LISTING_ROWS = [
    make_listing(1, 1),
    make_listing(1, 2, community="oaks"),
    make_listing(2, 2, community="oaks"),
    make_listing(3, 1),
]


def make_geocode_response(community: str, attempt: int, lng: int) -> dict:
    return {
        "address": f"甲市north区{community}",
        "attempt": attempt,
        "body": f"<lng>{lng}</lng><lat>2</lat>",
    }


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    cities = [{"city": "aa", "city_name": "甲"}]
    input_dir = write_tables(
        tmp_path / "data",
        listings=LISTING_ROWS,
        cities=cities,
        geocode_replies=[make_geocode_response("elms", 2, 1)],
    )
    return Inputs(spark, input_dir)


def test_retry_is_chosen_over_truncated_or_corrupt_responses(spark):
    # These response bodies are deliberately malformed.
    full_body = '<?xml version="1.0"?><r><!-- <lat>1</lat> --><LNG>116.5</LNG><latitude>5</latitude><lat>39.9</lat>'
    malformed_bodies = [full_body[:end] for end in range(len(full_body))]
    malformed_bodies += [
        f"<lng>116.5</lng>{lat}"
        for lat in ("<lat>3&9</lat>", "<lat>&x;39</lat>", "<lat/><lat>39</lat>")
    ]
    responses = [
        {"address": "a", "attempt": n, "body": body}
        for n, body in enumerate([*malformed_bodies, full_body])
    ]
    flagged_df = geocoding.flag_chosen_responses(
        make_df(spark, "geocode_replies", responses)
    )
    assert values(
        flagged_df.filter("chosen OR status != 'unreadable'"), "attempt", "lat"
    ) == [(len(malformed_bodies), Decimal("39.9"))]


def test_responses_are_parsed_in_the_jvm(inputs):
    plan = get_formatted_plan(geocoding.resolve_geocodes(inputs.geocode_replies))
    assert plan.count("from_xml(") == 1 and "Arrow" not in plan and "Python" not in plan
