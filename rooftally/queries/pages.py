"""Queries that each extract one type of data from the captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import details, discovery, overview
from rooftally.operators.pages import build_page_inventory
from rooftally.plans import ingest
from rooftally.schemas import DAY_KEYS
from rooftally.sources.inputs import Inputs
from rooftally.sources.warehouse import Warehouse


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every capture in both page tables, with its page kind and the fields parsed from its URL."""
    inputs = Inputs(spark, data_dir)
    overview_inventory, listing_inventory = (
        build_page_inventory(inputs.read(table)).select(
            F.lit(table).alias("source"), "*"
        )
        for table in ("overview_pages", "listing_pages")
    )
    return overview_inventory.union(listing_inventory)


def district_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts for each city and day, in index page order."""
    return overview.build_district_catalog(_load_overview(spark, data_dir))


def advertised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertised listing count per district and price band, and each band's page count."""
    return overview.get_advertised_counts(_load_overview(spark, data_dir))


def expected_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district and price band searches that each day's capture must cover."""
    return discovery.get_expected_bands(_load_overview(spark, data_dir))


def expected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result pages that each day's capture must fetch."""
    return discovery.get_expected_pages(
        discovery.get_searched_bands(_load_overview(spark, data_dir))
    )


def result_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing ID of each item on the captured result pages, or the reason it is missing."""
    return discovery.explode_result_items(
        discovery.parse_results(Inputs(spark, data_dir).listing_pages)
    )


def city_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of an ID in each day's search results, to show which districts and bands overlap."""
    results = discovery.parse_results(Inputs(spark, data_dir).listing_pages)
    return discovery.sightings(
        results, discovery.get_searched_bands(_load_overview(spark, data_dir))
    )


def listing_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices, layout and location names from each detail capture."""
    return details.extract_headlines(Inputs(spark, data_dir).listing_pages)


def listing_base_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the thirteen physical attributes from each detail capture."""
    return details.extract_base_attributes(Inputs(spark, data_dir).listing_pages)


def listing_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the water and electricity rate types (commercial or residential) from each detail capture."""
    return details.utilities(Inputs(spark, data_dir).listing_pages)


def listing_transaction_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing date, title, use, holding period, ownership and mortgage from each detail capture."""
    return details.extract_transaction_attributes(Inputs(spark, data_dir).listing_pages)


def listing_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each detail capture and quarantine the rejected ones with their page body."""
    return ingest.validate_pages(
        Warehouse(spark, out), Inputs(spark, data_dir).listing_pages
    )


def extract_district_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the previous day's deals for each catalog district, along with the city total."""
    return overview.district_deals(
        _load_pages_by_day(spark, data_dir, "city_index", "district_market")
    )


def extract_market_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site-reported daily counts of new listings, new customers and viewings."""
    return overview.market_counters(_load_pages_by_day(spark, data_dir, "city_market"))


def _load_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.parse_overview(Inputs(spark, data_dir).overview_pages)


def _load_pages_by_day(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load the given overview page kinds for a single consumer, partitioned by day so its steps share one shuffle."""
    captures = overview.parse_captures(Inputs(spark, data_dir).overview_pages, *kinds)
    return overview.select_first_usable(captures.repartition(*DAY_KEYS))
