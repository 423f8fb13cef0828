"""Geospatial price aggregation and coordinate outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import avg_unit_price
from rooftally.functions.sphere import distance_m, position
from rooftally.operators.calendar import current_listings, snapshots
from rooftally.operators.geocoding import locate
from rooftally.operators.joins import lookup_join
from rooftally.operators.ordered import aggregate_with_median
from rooftally.schemas import COMMUNITY_KEY, DAY_KEYS
from rooftally.sources.scratch import materialize

_FIELDS = ("district", "community", "total_price", "gross_area")


def build_price_grid(
    listings: DataFrame,
    runs: DataFrame,
    cities: DataFrame,
    geocode_responses: DataFrame,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Compute the daily count and average unit price of geocoded listings in each grid cell."""
    return (
        _aggregate_geocoded_communities(
            snapshots(listings, runs, *_FIELDS), cities, geocode_responses
        )
        .groupBy(
            *DAY_KEYS,
            F.floor(F.col("lng") * cells_per_degree).cast("int").alias("cell_x"),
            F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(
            F.sum("listing_count").alias("listing_count"),
            F.count_distinct("address").alias("address_count"),
            avg_unit_price(),
        )
    )


def get_current_places(
    listings: DataFrame,
    runs: DataFrame,
    cities: DataFrame,
    geocode_responses: DataFrame,
) -> DataFrame:
    """Return the listing count and average unit price per geocoded address in each city's latest snapshot."""
    return (
        _aggregate_geocoded_communities(
            current_listings(listings, runs, *_FIELDS), cities, geocode_responses
        )
        .groupBy("city", "address", "lng", "lat")
        .agg(F.sum("listing_count").alias("listing_count"), avg_unit_price())
    )


def find_coordinate_outliers(
    listings: DataFrame,
    cities: DataFrame,
    geocode_responses: DataFrame,
    max_distance_m: int = 50_000,
) -> DataFrame:
    """Return each community's distance from its district's median point and how many others share its coordinates."""
    district_keys = ["city", "district"]
    point_keys = ["city", "lng", "lat"]
    geocoded = locate(
        listings.select(COMMUNITY_KEY).distinct(), cities, geocode_responses
    )
    communities = materialize(geocoded.filter("lng IS NOT NULL").drop("address"))
    coordinates = communities.unpivot(district_keys, ["lng", "lat"], "axis", "degrees")
    centres = (
        aggregate_with_median(coordinates, [*district_keys, "axis"], "degrees")
        .groupBy(district_keys)
        .agg(
            F.expr("max(if(axis = 'lng', median, NULL)) AS centre_lng"),
            F.expr("max(if(axis = 'lat', median, NULL)) AS centre_lat"),
        )
    )
    duplicate_counts = communities.groupBy(point_keys).agg(
        F.expr("count(*) - 1 AS shared_with")
    )
    return (
        lookup_join(
            lookup_join(communities, centres, district_keys),
            duplicate_counts.filter("shared_with > 0"),
            point_keys,
            "left",
        )
        .withColumns(
            {
                "here": position("lng", "lat"),
                "centre": position("centre_lng", "centre_lat"),
            }
        )
        .withColumn("distance_m", distance_m("here", "centre"))
        .selectExpr(
            *COMMUNITY_KEY,
            "lng",
            "lat",
            "distance_m",
            f"distance_m > {max_distance_m:d} AS is_far",
            "coalesce(shared_with, 0) AS shared_with",
        )
    )


def _aggregate_geocoded_communities(
    listings: DataFrame, cities: DataFrame, geocode_responses: DataFrame
) -> DataFrame:
    """Compute daily totals per geocoded community, aggregating first so large communities do not skew the join."""
    daily_totals = listings.groupBy(*COMMUNITY_KEY, "snapshot_date").agg(
        F.count("*").alias("listing_count"),
        F.sum("total_price").alias("total_price"),
        F.sum("gross_area").alias("gross_area"),
    )
    return locate(daily_totals, cities, geocode_responses).filter("lng IS NOT NULL")
