"""Queries for city and district market statistics, their history, trends and the daily digest."""

from pyspark.sql import DataFrame, SparkSession

from rooftally import schemas
from rooftally.days import days_to_df, collect_days, build_day_filter
from rooftally.operators import history, stats, summaries
from rooftally.operators.calendar import get_latest_days, build_run_calendar
from rooftally.operators.diff import compare_snapshots
from rooftally.plans import exports, reports
from rooftally.schemas import DAY_KEYS
from rooftally.sources.inputs import Inputs
from rooftally.sources.warehouse import Warehouse


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve market metrics for each city and day with a completed run."""
    return _compute_daily_stats(Inputs(spark, data_dir))


def city_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily supply and area-weighted price, skipping the costly snapshot diff."""
    inputs = Inputs(spark, data_dir)
    return stats.compute_city_prices(inputs.listings, inputs.runs)


def district_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily supply and area-weighted price of every district in the catalogue."""
    return _district_prices(Inputs(spark, data_dir)).drop("slug")


def daily_stats_wide(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each city's daily statistics with one price column per district, then read them back."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    exports.write_wide_sheets(
        warehouse, _compute_daily_stats(inputs), _district_prices(inputs)
    )
    return exports.read_wide_sheets(warehouse)


def stats_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert daily statistics into the history table, which is seeded from the legacy sheets."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    reports.update_history(
        warehouse,
        inputs.stats_sheets,
        _compute_daily_stats(inputs),
        collect_days(inputs.runs),
    )
    return warehouse.history.read()


def latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest statistics for each city, reading only its last two snapshots."""
    inputs = Inputs(spark, data_dir)
    latest_days = get_latest_days(inputs.runs)
    calendar_df = build_run_calendar(inputs.runs).filter("days_after = 0")
    listings_df = inputs.listings.filter(
        build_day_filter(latest_days | {day.before for day in latest_days})
    )
    computed_df = stats.compute_day_stats(
        compare_snapshots(listings_df, calendar_df, "gross_area"),
        calendar_df,
        reports.read_input_site_stats(inputs),
    )
    sheet_stats_df = history.sheet_stats(inputs.stats_sheets)
    return history.newest(
        history.extend_history(
            sheet_stats_df, computed_df, days_to_df(spark, latest_days)
        )
    )


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's statistics as the plain-text and HTML bodies of the digest email."""
    return history.digest(daily_stats(spark, data_dir))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time series of listing count, average price and deals for each city's chart."""
    inputs = Inputs(spark, data_dir)
    deals_df = stats.city_deals(inputs.runs, inputs.districts, inputs.district_deals)
    computed_df = stats.compute_city_prices(inputs.listings, inputs.runs).join(
        deals_df, DAY_KEYS
    )
    return history.city_trend(_merge_sheet_history(inputs, computed_df))


def district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price time series of each district in its city's current catalogue."""
    inputs = Inputs(spark, data_dir)
    prices_df = history.extend_history(
        history.sheet_district_prices(inputs.stats_sheets),
        _district_prices(inputs).select(*schemas.DISTRICT_PRICES),
        inputs.runs,
    )
    return history.district_trend(
        prices_df,
        inputs.districts.filter(build_day_filter(get_latest_days(inputs.runs))),
    )


def trend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose supply or price deviates from the prior two weeks (bad data or a market shift)."""
    inputs = Inputs(spark, data_dir)
    return history.anomalies(
        _merge_sheet_history(
            inputs, stats.compute_city_prices(inputs.listings, inputs.runs)
        )
    )


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily supply and prices, with exact medians, by city, district, sub-area and community."""
    inputs = Inputs(spark, data_dir)
    return stats.compute_price_rollup(inputs.listings, inputs.runs)


def weekly_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly supply, turnover and price for each district."""
    inputs = Inputs(spark, data_dir)
    return stats.compute_weekly_district_stats(inputs.listings, inputs.runs)


def supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's days of supply: its inventory relative to its recent deals."""
    inputs = Inputs(spark, data_dir)
    return stats.days_of_supply(_district_prices(inputs), inputs.district_deals)


def inventory_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's time on market and the asking prices of its fresh and stale listings."""
    inputs = Inputs(spark, data_dir)
    return stats.compute_inventory_age(inputs.listings, inputs.runs)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily unit price quantiles for each district using quantile sketches."""
    inputs = Inputs(spark, data_dir)
    return summaries.compute_price_quantiles(inputs.listings, inputs.runs)


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate each district's distinct listing count over 28 days from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    sketch_table = Warehouse(spark, out).by_city(
        "listing_sketches", summaries.LISTING_SKETCHES_SCHEMA
    )
    sketch_table.replace(
        summaries.listing_sketches(inputs.listings, inputs.runs),
        collect_days(inputs.runs),
    )
    return summaries.distinct_listings(sketch_table.read())


def approx_busiest_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities that account for at least 1% of their city's supply."""
    inputs = Inputs(spark, data_dir)
    return summaries.find_busiest_communities(inputs.listings, inputs.runs)


def _compute_daily_stats(inputs: Inputs) -> DataFrame:
    return stats.compute_daily_stats(
        inputs.listings, inputs.runs, reports.read_input_site_stats(inputs)
    )


def _district_prices(inputs: Inputs) -> DataFrame:
    return stats.district_prices(inputs.listings, inputs.runs, inputs.districts)


def _merge_sheet_history(inputs: Inputs, computed_df: DataFrame) -> DataFrame:
    return history.extend_history(
        history.sheet_stats(inputs.stats_sheets), computed_df, inputs.runs
    )
