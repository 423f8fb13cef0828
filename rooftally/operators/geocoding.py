"""Enrich listings with coordinates from stored geocoder responses, with one lookup per address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import parse_as
from rooftally.functions.xml import extract_element_texts
from rooftally.operators.joins import join_dimension, lookup_join
from rooftally.schemas import COMMUNITY_KEY, COORDINATE_FIELDS, COORDINATE_TYPE
from rooftally.sources.scratch import materialize

# Schema of a valid geocoder response. For each address, the lowest attempt takes precedence.
GEOCODES_SCHEMA = {"address": "string", "attempt": "int"} | COORDINATE_FIELDS


def add_address(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``address`` used to query the geocoder, which is null if the city is unknown."""
    address_sql = "concat(city_name, '市', district, '区', community) AS address"
    return join_dimension(df, cities, ["city"], "left").selectExpr(
        *df.columns, address_sql
    )


def summarize_addresses(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per address with its listing count and first and last seen dates."""
    return (
        add_address(
            listings.select(*COMMUNITY_KEY, "listing_id", "snapshot_date"), cities
        )
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(
            F.count_distinct("city", "listing_id").alias("listing_count"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``status`` and, if that is ``ok``, its coordinates.

    Each coordinate comes from the first matching XML element. A truncated element may be missing
    digits, so it is treated as unreadable. The geocoder returns longitude 0 for an unknown address.
    """
    response_cols = ["address", "attempt", "has_body"]
    tags = ["lng", "lat"]
    extracted = responses.withColumns(
        {"has_body": F.isnotnull("body"), "texts": extract_element_texts("body", tags)}
    )
    status_sql = """CASE WHEN NOT has_body THEN 'no_body'
                     WHEN lng IS NULL OR lat IS NULL THEN 'unreadable'
                     WHEN lng = 0 THEN 'zero'
                     ELSE 'ok' END"""
    return (
        extracted.select(
            *response_cols,
            *[parse_as(f"texts.{tag}", COORDINATE_TYPE).alias(tag) for tag in tags],
        )
        .distinct()
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "address",
            "attempt",
            "status",
            "if(status = 'ok', lng, NULL) AS lng",
            "if(status = 'ok', lat, NULL) AS lat",
        )
    )


def resolve_geocodes(responses: DataFrame) -> DataFrame:
    """Return each queried address with its ``attempts`` and the coordinates of its first valid response."""
    return _select_first_valid_response(parse_responses(responses))


def flag_chosen_responses(responses: DataFrame) -> DataFrame:
    """Return :func:`parse_responses` output with ``chosen`` flagging the response used for each address."""
    parsed = materialize(parse_responses(responses))
    chosen_attempts = _select_first_valid_response(parsed).select(
        "address", "good_attempt"
    )
    joined = lookup_join(parsed, chosen_attempts, ["address"])
    return joined.selectExpr(*parsed.columns, "attempt <=> good_attempt AS chosen")


def locate(df: DataFrame, cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``address``, ``lng`` and ``lat``, null where unknown, without dropping or duplicating rows."""
    coordinates = (
        resolve_geocodes(responses)
        .filter("lng IS NOT NULL")
        .select("address", "lng", "lat")
    )
    geocoded = lookup_join(add_address(df, cities), coordinates, ["address"], "left")
    return geocoded.selectExpr(*df.columns, "address", "lng", "lat")


def find_geocode_updates(known_geocodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return :data:`GEOCODES_SCHEMA` rows for addresses that are new or have a lower valid attempt than before."""
    candidates = (
        resolve_geocodes(responses)
        .filter("lng IS NOT NULL")
        .selectExpr("address", "good_attempt AS attempt", "lng", "lat")
    )
    is_up_to_date = F.expr("known_address = address AND known_attempt <= attempt")
    return candidates.join(
        known_geocodes.selectExpr(
            "address AS known_address", "attempt AS known_attempt"
        ),
        is_up_to_date,
        "anti",
    )


def select_best_coordinates(geocodes: DataFrame) -> DataFrame:
    """Deduplicate :data:`GEOCODES_SCHEMA` rows by address, keeping the lowest attempt's coordinates."""
    return geocodes.groupBy("address").agg(
        *[F.min_by(name, "attempt").alias(name) for name in COORDINATE_FIELDS]
    )


def find_unlocated_addresses(address_counts: DataFrame) -> DataFrame:
    """Return the addresses without coordinates, with their total ``row_count``."""
    unlocated = address_counts.filter("address IS NOT NULL AND lng IS NULL")
    return unlocated.groupBy("city", "address").agg(
        F.sum("row_count").alias("row_count")
    )


def _select_first_valid_response(parsed: DataFrame) -> DataFrame:
    valid_attempt = F.expr("if(status = 'ok', attempt, NULL)")
    return parsed.groupBy("address").agg(
        F.count("*").alias("attempts"),
        F.min(valid_attempt).alias("good_attempt"),
        F.min_by("lng", valid_attempt).alias("lng"),
        F.min_by("lat", valid_attempt).alias("lat"),
    )
