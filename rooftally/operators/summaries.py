"""Compact summaries of the snapshots: quantile sketches, distinct-count sketches, heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.calendar import snapshots
from rooftally.operators.joins import lookup_join
from rooftally.schemas import COMMUNITY_KEY, DAY_KEYS, DAY_FIELDS
from rooftally.sources.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

LISTING_SKETCHES_SCHEMA = DAY_FIELDS | {
    "district": "string",
    "day_count": "bigint",
    "sketch": "binary",
}

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_price_quantiles(
    listings: DataFrame, runs: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate daily quantiles of the site's unit price per district, with a relative rank error up to 1/accuracy."""
    estimates = F.percentile_approx("unit_price", list(QUANTILES.values()), accuracy)
    return (
        snapshots(
            listings.filter("unit_price IS NOT NULL"), runs, "district", "unit_price"
        )
        .groupBy(*DAY_KEYS, "district")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def listing_sketches(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the listing count and a HyperLogLog ``sketch`` of listing IDs per district and day."""
    return (
        snapshots(listings, runs, "district")
        .groupBy(*DAY_KEYS, "district")
        .agg(
            F.count("*").alias("day_count"),
            F.hll_sketch_agg("listing_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_listings(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate the distinct listing count over the trailing ``days`` using only :func:`listing_sketches`."""
    trailing_window = (
        Window.partitionBy("city", "district")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return sketches.select(
        *DAY_KEYS, "district", "day_count", estimate.alias(f"distinct_{days}d")
    )


def find_busiest_communities(
    listings: DataFrame, runs: DataFrame, share_pct: int = 1
) -> DataFrame:
    """Return the communities with at least ``share_pct`` percent of their city's snapshot rows.

    The rows need exact deduplication anyway, after which an exact count is cheaper than a
    sketch. ``estimated_rows`` is therefore exact.
    """
    counts = materialize(
        snapshots(listings, runs, "district", "community")
        .groupBy(COMMUNITY_KEY)
        .agg(F.count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("city").agg(F.sum("estimated_rows").alias("city_rows"))
    return lookup_join(counts, totals, ["city"]).filter(
        f"estimated_rows * 100 >= city_rows * {share_pct}"
    )
