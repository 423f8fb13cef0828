"""Streaming jobs that process all available input and stop. Rerun with the same ``out`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.sources.inputs import Inputs
from rooftally.sources.warehouse import Warehouse
from rooftally.streaming.pages import CaptureHealth, DetailIngest, FetchLag
from rooftally.streaming.snapshots import DailyReports, DistrictPrices, PriceAlerts


def stream_daily_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each day's statistics and write its change tables when its completion marker arrives."""
    return DailyReports(Inputs(spark, data_dir), Warehouse(spark, out)).catch_up()


def stream_detail_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse detail pages into daily listing rows as the pages are captured."""
    return DetailIngest(Inputs(spark, data_dir), Warehouse(spark, out)).catch_up()


def stream_capture_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count captures and failures per 15-minute window, alerting when too many are rejected."""
    return CaptureHealth(Inputs(spark, data_dir), Warehouse(spark, out)).catch_up()


def stream_district_prices(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain running counts and average prices per district as snapshot rows arrive."""
    return DistrictPrices(Inputs(spark, data_dir), Warehouse(spark, out)).catch_up()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit an alert when a listing's price reaches a new low at least 5% below its previous peak."""
    return PriceAlerts(Inputs(spark, data_dir), Warehouse(spark, out)).catch_up()


def stream_fetch_lag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report whether the detail page for each result-page ID was fetched on time, late or never."""
    return FetchLag(Inputs(spark, data_dir), Warehouse(spark, out)).catch_up()
