"""Market analysis of the stored snapshots: listing lifecycles, price indexes and like-for-like prices."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import identity, indexes, lifecycle, valuation
from rooftally.sources.inputs import Inputs


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's continuous periods on the market, ignoring one-day gaps caused by failed pages."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.compute_listing_spells(inputs.listings, inputs.runs)


def listing_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing's asking price history, to identify sellers who cut repeatedly."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.summarize_price_paths(inputs.listings, inputs.runs)


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival curves per district: the share of new listings still active after a given number of days."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.survival(inputs.listings, inputs.runs)


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per city that is unaffected by added and removed listings."""
    inputs = Inputs(spark, data_dir)
    return indexes.compute_matched_index(inputs.listings, inputs.runs)


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a constant-quality daily price index per district, fitted on all repeat observations."""
    inputs = Inputs(spark, data_dir)
    return indexes.compute_repeat_index(inputs.listings, inputs.runs)


def price_mix_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily change in average price into removal, repricing and addition effects."""
    inputs = Inputs(spark, data_dir)
    return indexes.decompose_price_change(inputs.listings, inputs.runs)


def attribute_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-community price premiums for layout, orientation, floor, finish, elevator and use."""
    inputs = Inputs(spark, data_dir)
    return valuation.compute_attribute_premiums(inputs.listings, inputs.runs)


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current listing's price with that of similar homes in its community."""
    inputs = Inputs(spark, data_dir)
    return valuation.price_against_comparables(inputs.listings, inputs.runs)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced above twice or below half their community's median, e.g. from data entry errors."""
    inputs = Inputs(spark, data_dir)
    return valuation.find_price_outliers(inputs.listings, inputs.runs)


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recently removed homes that were relisted under a different ID."""
    inputs = Inputs(spark, data_dir)
    return identity.relisted_homes(inputs.listings, inputs.runs)


def home_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing to a physical home, so that counts can be deduplicated across listing IDs."""
    inputs = Inputs(spark, data_dir)
    return identity.cluster_listings_by_home(inputs.listings, inputs.runs)


def budget_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest home within each budget per day, both by district and citywide."""
    inputs = Inputs(spark, data_dir)
    return valuation.compute_budget_frontier(inputs.listings, inputs.runs)


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-week delisting rate after a price cut with that of nearby listings without a cut."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.compute_price_cut_effects(inputs.listings, inputs.runs)
