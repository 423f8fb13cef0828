"""Incremental merges of new snapshots into per-listing state, without rereading processed snapshots.

``days`` is the output of ``calendar.build_run_calendar`` for the new days only. They must all be later
than the days already merged into the state.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.joins import join_dimension
from rooftally.schemas import (
    AREA_TYPE,
    LISTING_KEY,
    DAY_KEYS,
    LISTING_KEYS,
    LISTING_DAY_KEYS,
    PRICE_TYPE,
)

_LATEST_FIELDS = {
    "district": "string",
    "community": "string",
    "total_price": PRICE_TYPE,
    "gross_area": AREA_TYPE,
}

CURRENT_LISTINGS_SCHEMA = {
    "city": "string",
    "listing_id": "bigint",
    "first_seen": "date",
    "last_seen": "date",
    "days_seen": "bigint",
    "first_price": PRICE_TYPE,
    **_LATEST_FIELDS,
    "is_active": "boolean",
}

PRICE_VERSIONS_SCHEMA = {
    "city": "string",
    "listing_id": "bigint",
    "version_no": "int",
    "total_price": PRICE_TYPE,
    "valid_from": "date",
    "valid_to": "date",
    "end_reason": "string",
}


def merge_current(state: DataFrame, listings: DataFrame, days: DataFrame) -> DataFrame:
    """Upsert snapshots into one row per listing, marking listings absent from the latest snapshot as inactive."""
    updates = (
        join_dimension(listings, days, DAY_KEYS)
        .select(*LISTING_DAY_KEYS, *_LATEST_FIELDS, "days_after")
        .distinct()
        .selectExpr(
            *LISTING_KEYS,
            "snapshot_date AS first_seen",
            "snapshot_date AS last_seen",
            "1L AS days_seen",
            "total_price AS first_price",
            *_LATEST_FIELDS,
            "days_after = 0 AS is_active",
        )
    )
    return (
        state.select(*CURRENT_LISTINGS_SCHEMA)
        .withColumn("is_active", F.lit(False))
        .unionByName(updates)
        .groupBy(LISTING_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_seen").alias("days_seen"),
            F.min_by("first_price", "first_seen").alias("first_price"),
            *[F.max_by(name, "last_seen").alias(name) for name in _LATEST_FIELDS],
            F.bool_or("is_active").alias("is_active"),
        )
    )


def merge_price_versions(
    state: DataFrame, listings: DataFrame, days: DataFrame
) -> DataFrame:
    """Merge snapshots into an SCD Type 2 history, with one row per listing and interval of finished days at one price.

    ``state`` holds only the latest version of each listing. The result contains that version and any
    newer ones, with ``is_latest`` marking the last. Each new snapshot row is a one-day interval.
    Adjacent intervals with the same price are merged, whether stored or new, so the versions do not
    depend on how the days are batched into loads.
    """
    interval_columns = [*LISTING_KEYS, "total_price", "valid_from", "valid_to"]
    load_start = days.filter("day_no = 1").selectExpr(
        "city", "snapshot_date AS load_start"
    )
    existing_versions = join_dimension(state, load_start, ["city"])
    existing_versions = existing_versions.withColumn(
        "valid_to", F.coalesce("valid_to", "load_start")
    )
    new_intervals = (
        join_dimension(listings, days, DAY_KEYS)
        .withColumnsRenamed({"snapshot_date": "valid_from", "next_run": "valid_to"})
        .select(interval_columns)
        .distinct()
    )
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("valid_from")
    is_same_version = (
        F.lag("valid_to").over(listing_window) == F.col("valid_from")
    ) & (F.lag("total_price").over(listing_window) == F.col("total_price"))
    return (
        existing_versions.select(*interval_columns, "version_no")
        .unionByName(new_intervals, allowMissingColumns=True)
        .withColumns(
            {
                "starts": F.coalesce(
                    "version_no", F.when(is_same_version, 0).otherwise(1)
                ),
                "next_seen": F.lead("valid_from").over(listing_window),
            }
        )
        .withColumn("version_no", F.sum("starts").over(listing_window).cast("int"))
        .groupBy(*LISTING_KEYS, "version_no", "total_price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.max_by("next_seen", "valid_from").alias("next_seen"),
        )
        .selectExpr(
            "* EXCEPT (next_seen)",
            """CASE WHEN valid_to = next_seen THEN 'repriced'
                    WHEN valid_to IS NOT NULL THEN 'removed' END AS end_reason""",
            "next_seen IS NULL AS is_latest",
        )
    )
