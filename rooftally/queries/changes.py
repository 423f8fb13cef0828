"""Queries on changes between consecutive stored snapshots.

A day is compared only if both it and the previous calendar day finished.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import diff
from rooftally.operators.calendar import get_comparable_days
from rooftally.schemas import LISTING_DAY_KEYS
from rooftally.sources.inputs import Inputs

_PRICE_COLUMNS = ["total_price", "old_total_price", "unit_price", "old_unit_price"]


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing as added, removed, price drop, price rise or unchanged, with both days' prices."""
    inputs = Inputs(spark, data_dir)
    changes = diff.compare_snapshots(
        inputs.listings, get_comparable_days(inputs.runs), "unit_price"
    )
    return changes.select(*LISTING_DAY_KEYS, "change_type", *_PRICE_COLUMNS)


def price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous day's prices for listings present on both days."""
    retained = snapshot_diff(spark, data_dir).filter(
        "change_type NOT IN ('added', 'removed')"
    )
    return retained.select(*LISTING_DAY_KEYS, *_PRICE_COLUMNS)


def added_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of listings that were absent the previous day."""
    return _load_change_table(spark, data_dir, "added")


def removed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last full row of each removed listing, dated the first day it is missing."""
    return _load_change_table(spark, data_dir, "removed")


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of listings whose price fell, with old prices and the change amount and percentage."""
    return _load_change_table(spark, data_dir, "drops")


def price_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of listings whose price rose, with old prices and the change amount and percentage."""
    return _load_change_table(spark, data_dir, "rises")


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten steepest price drops per city and day, for a buyer's watch list."""
    inputs = Inputs(spark, data_dir)
    return diff.get_top_price_drops(inputs.listings, inputs.runs)


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to areas, layouts, dates and other fields that the price diff does not cover."""
    inputs = Inputs(spark, data_dir)
    return diff.detect_attribute_changes(inputs.listings, inputs.runs)


def diff_across_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each day against the city's previous finished day, so no changes are lost when a run is missed."""
    inputs = Inputs(spark, data_dir)
    return diff.diff_since_previous_run(inputs.listings, inputs.runs)


def _load_change_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return diff.compute_daily_changes(inputs.listings, inputs.runs, table_name)
