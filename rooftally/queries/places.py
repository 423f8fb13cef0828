"""Geospatial queries: geocoding, heat maps, nearest neighbours and neighbourhood clusters."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import geocoding, maps, proximity, similarity
from rooftally.operators.calendar import IS_PRICED, current_listings
from rooftally.plans.backfill import finished_day_sizes
from rooftally.plans.locations import Locator, located_listings, write_located_listings
from rooftally.schemas import LISTING_DAY_KEYS
from rooftally.sources.inputs import Inputs
from rooftally.sources.warehouse import Warehouse


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses to geocode, deduplicated across listings and days."""
    inputs = Inputs(spark, data_dir)
    return geocoding.summarize_addresses(inputs.listings, inputs.cities)


def geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates from each stored geocoder response and flag the one chosen for its address."""
    return geocoding.flag_chosen_responses(Inputs(spark, data_dir).geocode_replies)


def geocode_enrich(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every listing row enriched with its coordinates, and record the unresolved addresses."""
    geocoded = write_located_listings(Inputs(spark, data_dir), Warehouse(spark, out))
    return geocoded.select(*LISTING_DAY_KEYS, "address", "lng", "lat")


def geocode_catchup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Geocode listings in three incremental loads, showing which load geocoded each row and last wrote its day.

    Load 1 adds the earlier days and first-attempt responses, load 2 the retried responses, and load 3 the latest date.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    row_counts = finished_day_sizes(inputs.listings, inputs.runs)
    latest_date = max((day.date for day in row_counts), default=None)
    latest_counts = {
        day: count for day, count in row_counts.items() if day.date == latest_date
    }
    earlier_counts = {
        day: count for day, count in row_counts.items() if day.date != latest_date
    }

    locator = Locator(warehouse, inputs.cities)
    responses = inputs.geocode_replies
    locator.load(
        inputs.listings, earlier_counts, responses.filter("attempt <= 1"), load_no=1
    )
    locator.load(replies=responses.filter("attempt > 1"), load_no=2)
    locator.load(inputs.listings, latest_counts, load_no=3)
    geocoded = located_listings(warehouse).read()
    return geocoded.select(
        *LISTING_DAY_KEYS, "address", "lng", "lat", "located_in", "day_written_in"
    )


def geocode_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspect coordinates that are far from their district or shared by several communities."""
    inputs = Inputs(spark, data_dir)
    return maps.find_coordinate_outliers(
        inputs.listings, inputs.cities, inputs.geocode_replies
    )


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily supply and price into 0.01-degree grid cells for heat maps."""
    inputs = Inputs(spark, data_dir)
    return maps.build_price_grid(
        inputs.listings, inputs.runs, inputs.cities, inputs.geocode_replies
    )


def nearby_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each community with active listings, return the five nearest within 2 km and their prices."""
    return proximity.find_nearby_communities(_load_current_places(spark, data_dir))


def neighbourhood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communities with active listings into neighbourhoods by density, ignoring district boundaries."""
    return proximity.cluster_neighbourhoods(_load_current_places(spark, data_dir))


def similar_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active listing, return the five most similar in other communities by location, price and size."""
    inputs = Inputs(spark, data_dir)
    active_listings = current_listings(
        inputs.listings,
        inputs.runs,
        "district",
        "community",
        "total_price",
        "gross_area",
    )
    geocoded = geocoding.locate(
        active_listings.filter(IS_PRICED), inputs.cities, inputs.geocode_replies
    )
    return similarity.find_similar_homes(geocoded.filter("lng IS NOT NULL"))


def _load_current_places(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return maps.get_current_places(
        inputs.listings, inputs.runs, inputs.cities, inputs.geocode_replies
    )
