"""Listing lifecycle analysis: time on market, price changes and delisting.

Per-listing windows run after deduplication, so their partition size is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.numbers import percent
from rooftally.operators.calendar import (
    filter_finished_days,
    build_run_calendar,
    snapshots,
)
from rooftally.operators.joins import join_dimension
from rooftally.schemas import LISTING_KEY, DAY_KEYS, LISTING_KEYS, LISTING_DAY_KEYS

# Exclusive upper bound, in percent, of each price cut band. All other cuts are classified as "large".
CUT_BANDS = {"small": 2, "medium": 5}


def compute_price_changes(
    listings: DataFrame, runs: DataFrame, *fields: str
) -> DataFrame:
    """Return snapshot rows with ``move``, the price change since the listing's previous snapshot."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("snapshot_date")
    price_change = F.col("total_price") - F.lag("total_price").over(listing_window)
    return snapshots(listings, runs, "total_price", *fields).withColumn(
        "move", price_change
    )


def compute_listing_spells(
    listings: DataFrame, runs: DataFrame, max_gap_days: int = 1
) -> DataFrame:
    """Sessionize each listing's snapshots into spells (continuous periods on the market).

    A failed page fetch drops a listing from that day's snapshot, so a gap of up to ``max_gap_days``
    finished days does not end a spell. Days without a finished run do not count toward a gap.
    """
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("day_no")
    is_same_spell = (
        F.col("day_no") - F.lag("day_no").over(listing_window) <= max_gap_days + 1
    )
    return (
        join_dimension(listings, build_run_calendar(runs), DAY_KEYS)
        .select(*LISTING_DAY_KEYS, "total_price", "day_no", "days_after")
        .distinct()
        .withColumn("starts", F.when(is_same_spell, 0).otherwise(1))
        .withColumn("spell_no", F.sum("starts").over(listing_window).cast("int"))
        .groupBy(*LISTING_KEYS, "spell_no")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.min_by("total_price", "day_no").alias("start_price"),
            F.max_by("total_price", "day_no").alias("end_price"),
            F.count("*").alias("days_seen"),
            F.expr("max(day_no) - min(day_no) + 1 - count(*) AS days_bridged"),
            (F.min("days_after") <= max_gap_days).alias("is_open"),
        )
    )


def summarize_price_paths(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize the asking price history in one row per listing."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("snapshot_date")
    return (
        compute_price_changes(listings, runs)
        .filter("move IS NULL OR move != 0")
        .withColumn("drops", F.count_if(F.col("move") < 0).over(listing_window))
        .withColumn(
            "drops_at_last_rise",
            F.max(F.expr("if(move > 0, drops, 0)")).over(listing_window),
        )
        .groupBy(LISTING_KEYS)
        .agg(
            F.min_by("total_price", "snapshot_date").alias("first_price"),
            F.max_by("total_price", "snapshot_date").alias("last_price"),
            F.min("total_price").alias("min_price"),
            F.max("total_price").alias("max_price"),
            F.max("drops").alias("drop_count"),
            F.expr("count_if(move > 0) AS rise_count"),
            F.expr("max(drops - drops_at_last_rise) AS longest_drop_streak"),
            F.expr(
                "datediff(min(if(move < 0, snapshot_date, NULL)), min(snapshot_date))"
                " AS days_to_first_drop"
            ),
        )
        .withColumn(
            "net_change_pct", percent("last_price - first_price", "first_price")
        )
    )


def survival(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time on market for each district.

    Only listings with an observed start date are included. Listings still active on their city's last
    finished day are right-censored: they count as at risk for as long as they were observed.
    """
    calendar = build_run_calendar(runs)
    start_dates = calendar.filter("yesterday IS NOT NULL").selectExpr(
        "city", "snapshot_date AS first_seen"
    )
    end_dates = calendar.selectExpr(
        "city", "snapshot_date AS last_seen", "next_run AS ended_on"
    )
    # Pre-aggregate each listing's days with a hash aggregate to reduce the input to the sort aggregate.
    durations = (
        filter_finished_days(listings, runs)
        .groupBy(*LISTING_KEY, "district")
        .agg(
            F.min("snapshot_date").alias("since"),
            F.max("snapshot_date").alias("through"),
        )
        .groupBy(LISTING_KEY)
        .agg(
            F.min("since").alias("first_seen"),
            F.max("through").alias("last_seen"),
            F.min_by("district", "since").alias("district"),
        )
        .transform(join_dimension, start_dates, ["city", "first_seen"], "semi")
        .transform(join_dimension, end_dates, ["city", "last_seen"])
        .withColumn(
            "duration_days",
            F.expr("datediff(coalesce(ended_on, last_seen), first_seen)"),
        )
        .groupBy("city", "district", "duration_days")
        .agg(
            F.count("ended_on").alias("ended"),
            F.expr("count_if(ended_on IS NULL) AS censored"),
        )
    )
    district_window = Window.partitionBy("city", "district")
    at_risk = F.sum(F.expr("ended + censored")).over(
        district_window.orderBy(F.desc("duration_days"))
    )
    return durations.select(
        "city",
        "district",
        "duration_days",
        at_risk.alias("at_risk"),
        "ended",
        "censored",
    ).withColumn(
        "survival",
        F.product(F.expr("1 - ended / at_risk")).over(
            district_window.orderBy("duration_days")
        ),
    )


def compute_price_cut_effects(
    listings: DataFrame, runs: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Count the listings that are off the market ``horizon_days`` after a price cut, per city and cut band.

    The control group is the listings in the same district whose price was unchanged that day.
    ``expected_gone`` is the expected count at the control group's delisting rate, and ``lift`` is the ratio
    of actual to expected. Cuts with no control group or no finished run on the horizon date are excluded.
    """
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("day_no")
    count_at_horizon = F.count("*").over(
        listing_window.rangeBetween(horizon_days, horizon_days)
    )
    old_price = F.when(
        F.lag("day_no").over(listing_window) == F.col("day_no") - 1,
        F.lag("total_price").over(listing_window),
    )
    eligible_days = runs.selectExpr(
        "city", f"snapshot_date - {horizon_days:d} AS snapshot_date"
    )

    cut_pct = percent("old_price - total_price", "old_price")
    cut_band = F.coalesce(
        *[F.when(cut_pct < limit, name) for name, limit in CUT_BANDS.items()],
        F.lit("large"),
    )
    peer_rate = F.max(F.expr("if(cut_band IS NULL, gone / homes, NULL)")).over(
        Window.partitionBy(*DAY_KEYS, "district")
    )
    return (
        snapshots(
            listings,
            runs,
            "district",
            "total_price",
            "unix_date(snapshot_date) AS day_no",
        )
        .withColumns({"old_price": old_price, "is_gone": count_at_horizon == 0})
        .filter("total_price > 0 AND total_price <= old_price")
        .transform(join_dimension, eligible_days, DAY_KEYS, "semi")
        .groupBy(
            *DAY_KEYS,
            "district",
            F.when(F.expr("total_price < old_price"), cut_band).alias("cut_band"),
        )
        .agg(F.count("*").alias("homes"), F.count_if("is_gone").alias("gone"))
        .withColumn("peer_rate", peer_rate)
        .dropna(subset=["cut_band", "peer_rate"])
        .groupBy("city", "cut_band")
        .agg(
            F.sum("homes").alias("cut_count"),
            F.sum("gone").alias("gone_count"),
            F.expr("sum(homes * peer_rate) AS expected_gone"),
        )
        .withColumn("lift", F.try_divide("gone_count", "expected_gone"))
    )
