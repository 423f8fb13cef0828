"""Queries on daily capture completeness and the fetches that need a retry."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.days import days_to_df, collect_days, build_day_filter
from rooftally.operators import capture
from rooftally.operators.details import extract_block_labels, parse_details
from rooftally.operators.discovery import (
    get_listing_ids,
    parse_results,
    get_searched_bands,
    get_searched_districts,
)
from rooftally.operators.geocoding import resolve_geocodes
from rooftally.operators.overview import build_district_catalog, parse_overview
from rooftally.plans import ingest
from rooftally.sources.inputs import Inputs
from rooftally.sources.warehouse import Warehouse


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first usable capture of each page and whether it required a retry."""
    pages = Inputs(spark, data_dir).listing_pages
    return capture.classify_attempt_outcomes(parse_results(pages), parse_details(pages))


def retry_worklist(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return the result pages, detail pages and addresses to retry."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.listing_pages
    overview = parse_overview(inputs.overview_pages)
    retries = capture.build_retry_worklist(
        parse_results(pages),
        parse_details(pages),
        get_searched_bands(overview),
        inputs.cities,
        resolve_geocodes(inputs.geocode_replies),
    )
    worklist = ingest.worklist(Warehouse(spark, out))
    days = collect_days(overview)
    worklist.replace(retries, days)
    return worklist.read(days)


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of IDs found with the advertised count for each district and price band."""
    inputs = Inputs(spark, data_dir)
    overview = parse_overview(inputs.overview_pages)
    return capture.compute_coverage(
        get_searched_districts(overview),
        get_searched_bands(overview),
        parse_results(inputs.listing_pages),
    )


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings found, fetched, parsed and geocoded on each captured day."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.listing_pages
    overview = parse_overview(inputs.overview_pages)
    return capture.compute_capture_funnel(
        build_district_catalog(overview),
        parse_results(pages),
        parse_details(pages),
        get_searched_bands(overview),
        inputs.cities,
        resolve_geocodes(inputs.geocode_replies),
    )


def removal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify removals on captured days as real delistings or the result of a failed page or search."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.listing_pages
    overview = parse_overview(inputs.overview_pages)
    days = collect_days(build_district_catalog(overview))
    stored_days = ({day.before for day in days} - days) & collect_days(inputs.runs)
    return capture.classify_removals(
        days_to_df(spark, days),
        get_listing_ids(parse_results(pages), get_searched_bands(overview)),
        parse_details(pages),
        inputs.listings.filter(build_day_filter(stored_days)),
    )


def page_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of pages with each label, to detect labels that the site renames or drops."""
    return capture.compute_label_drift(
        extract_block_labels(Inputs(spark, data_dir).listing_pages)
    )
