"""Daily market statistics for cities and districts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.functions.numbers import avg_unit_price, percent, ratio
from rooftally.operators.calendar import (
    filter_finished_days,
    build_run_calendar,
    snapshots,
)
from rooftally.operators.diff import compare_snapshots
from rooftally.operators.joins import (
    join_dimension,
    lookup_join,
    left_join_all,
    union_by_name,
)
from rooftally.operators.ordered import aggregate_with_median
from rooftally.schemas import DAY_KEYS
from rooftally.sources.scratch import materialize

# Geographic hierarchy within a city, from coarsest to finest.
PLACE_LEVELS = ["district", "subarea", "community"]

# Listing age bands, mapped to their inclusive upper bound in days.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90, "91-180": 180}


def compute_day_stats(
    changes: DataFrame, days: DataFrame, site_stats: DataFrame | None = None
) -> DataFrame:
    """Compute listing count, average price and the six change metrics per day, including days without listings.

    ``changes`` is the output of :func:`~rooftally.operators.diff.compare_snapshots` for these days, with
    ``gross_area``. Change metrics are null for days without a ``yesterday``. Means use rounded percentages.
    Given ``site_stats`` from :func:`combine_site_stats`, the same aggregation yields all twelve daily statistics.
    """
    supply_exprs = (
        "if(total_price IS NULL, 0, 1) AS homes",
        "total_price AS prices",
        "gross_area AS areas",
    )
    return compute_day_stats_from_collapsed(
        changes.selectExpr("*", *supply_exprs), days, site_stats
    )


def compute_day_stats_from_collapsed(
    collapsed: DataFrame, days: DataFrame, site_stats: DataFrame | None = None
) -> DataFrame:
    """Like :func:`compute_day_stats`, but for the output of :func:`~rooftally.operators.diff.collapse_unchanged`."""
    facts = [
        collapsed.selectExpr(
            *DAY_KEYS, "homes", "prices", "areas", "change_type", "change_pct"
        ),
        days.selectExpr(*DAY_KEYS, "yesterday IS NOT NULL AS is_compared"),
    ]
    sql_aggs = [
        "max(is_compared) AS is_compared",
        "coalesce(sum(homes), 0) AS total_count",
    ]
    if site_stats is not None:
        facts.append(site_stats)
        sql_aggs += [
            "sum(deal_count) AS deal_count",
            *[f"max({name}) AS {name}" for name in schemas.SITE_COUNTERS],
        ]
    metric_aggs = [
        avg_unit_price("prices", "areas"),
        *_change_count_exprs(),
        _mean_change_expr("drop"),
        _mean_change_expr("rise"),
    ]
    totals = (
        union_by_name(*facts)
        .groupBy(DAY_KEYS)
        .agg(*map(F.expr, sql_aggs), *metric_aggs)
    )
    return totals.filter("is_compared IS NOT NULL").selectExpr(
        *[
            (
                f"if(is_compared, coalesce({name}, 0), NULL) AS {name}"
                if name in schemas.CHANGE_METRICS
                else name
            )
            for name in (
                schemas.DAILY_METRICS if site_stats is None else schemas.DAILY_STATS
            )
        ]
    )


def compute_daily_stats(
    listings: DataFrame, runs: DataFrame, site_stats: DataFrame | None = None
) -> DataFrame:
    """Run :func:`compute_day_stats` for every finished day in a single pass over the listings."""
    days = build_run_calendar(runs)
    return compute_day_stats(
        compare_snapshots(listings, days, "gross_area"), days, site_stats
    )


def compute_city_prices(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute listing count and average price per finished day, for callers that need no change metrics."""
    totals = (
        snapshots(listings, runs, "total_price", "gross_area")
        .groupBy(DAY_KEYS)
        .agg(F.count("*").alias("total_count"), avg_unit_price())
    )
    return left_join_all(DAY_KEYS, runs.select(DAY_KEYS), totals).fillna(
        0, ["total_count"]
    )


def get_catalog_deals(
    runs: DataFrame, districts: DataFrame, district_deals: DataFrame
) -> DataFrame:
    """Return rows whose ``deal_count`` sums to each finished day's catalogue total, treating unknown counts as 0."""
    entries = union_by_name(districts, district_deals).groupBy(*DAY_KEYS, "slug")
    entries = entries.agg(
        F.expr("size(collect_set(position)) * max(deals) AS deal_count")
    ).drop("slug")
    return entries.union(runs.selectExpr(*DAY_KEYS, "0L"))


def city_deals(
    runs: DataFrame, districts: DataFrame, district_deals: DataFrame
) -> DataFrame:
    """Sum the ``deal_count`` from :func:`get_catalog_deals` per city and day."""
    return (
        get_catalog_deals(runs, districts, district_deals)
        .groupBy(DAY_KEYS)
        .agg(F.expr("sum(deal_count) AS deal_count"))
    )


def combine_site_stats(deals: DataFrame, counters: DataFrame) -> DataFrame:
    """Union the site's additive deal counts with its three counters. A day may have any number of rows."""
    return union_by_name(deals, counters)


def district_prices(
    listings: DataFrame, runs: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute listing count and average price per catalogue entry and finished day; both are 0 without listings."""
    totals = (
        snapshots(listings, runs, "district", "total_price", "gross_area")
        .groupBy(*DAY_KEYS, "district")
        .agg(F.count("*").alias("listing_count"), avg_unit_price())
    )
    catalog = filter_finished_days(districts, runs).distinct()
    return catalog.join(totals, [*DAY_KEYS, "district"], "left").selectExpr(
        *catalog.columns,
        "coalesce(listing_count, 0) AS listing_count",
        "if(listing_count IS NULL, 0, avg_unit_price) AS avg_unit_price",
    )


def days_of_supply(prices: DataFrame, district_deals: DataFrame) -> DataFrame:
    """Estimate how many days the inventory in :func:`district_prices` would last at the trailing 7-day deal rate."""
    trailing_deals = (
        district_deals.filter("deals IS NOT NULL")
        .distinct()
        .withColumn(
            "snapshot_date",
            F.expr("explode(sequence(snapshot_date, snapshot_date + 6))"),
        )
        .groupBy(*DAY_KEYS, "slug")
        .agg(F.count("*").alias("deal_days"), F.sum("deals").alias("deals_7d"))
    )
    supply_days = ratio("listing_count * deal_days", "deals_7d")
    return (
        prices.join(trailing_deals, [*DAY_KEYS, "slug"], "left")
        .fillna(0, ["deal_days", "deals_7d"])
        .select(
            *DAY_KEYS, "position", "district", "listing_count", "deal_days", "deals_7d"
        )
        .withColumn("days_of_supply", supply_days)
    )


def compute_price_rollup(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Roll up daily listing counts and prices by city, district, sub-area and community."""
    group_keys = [*DAY_KEYS, "depth", *PLACE_LEVELS]
    # Asking prices are round numbers, so pre-aggregating by price leaves few rows even in the largest group.
    # Rolled-up levels use empty strings instead of nulls because the grouping columns are also join keys.
    price_counts = (
        snapshots(listings, runs, *PLACE_LEVELS, "total_price", "gross_area")
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(len(PLACE_LEVELS)))))
        .withColumns(_mask_levels_below_depth(otherwise=F.lit("")))
        .groupBy(*group_keys, "total_price")
        .agg(F.count("*").alias("homes"), F.sum("gross_area").alias("areas"))
    )
    rollup = aggregate_with_median(
        materialize(price_counts),
        group_keys,
        "total_price",
        F.sum("homes").alias("listing_count"),
        avg_unit_price("total_price * CAST(homes AS decimal(12,0))", "areas"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
        weight="homes",
    )
    return rollup.withColumns(_mask_levels_below_depth(otherwise=F.lit(None))).select(
        *DAY_KEYS,
        F.get(F.lit(["city", *PLACE_LEVELS]), "depth").alias("level"),
        *PLACE_LEVELS,
        "listing_count",
        "avg_unit_price",
        "min_price",
        F.col("median").alias("median_price"),
        "max_price",
    )


def compute_weekly_district_stats(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute weekly supply, turnover and price per district, with the week-over-week price change."""
    days = build_run_calendar(runs)
    # Encode districts as integers for the comparison so that Spark can avoid a sort-based aggregation.
    district_codes = materialize(
        listings.select("district")
        .distinct()
        .withColumn("code", F.monotonically_increasing_id())
    )
    changes = (
        compare_snapshots(
            lookup_join(listings, district_codes, ["district"]),
            days,
            "code",
            "gross_area",
        )
        .transform(join_dimension, days.select(*DAY_KEYS, "yesterday"), DAY_KEYS)
        .selectExpr(
            "city",
            "coalesce(code, old_code) AS code",
            "trunc(snapshot_date, 'week') AS week_start",
            "if(total_price IS NULL, NULL, listing_id) AS listing_id",
            "if(yesterday IS NULL, NULL, change_type) AS change_type",
            "total_price",
            "gross_area",
        )
    )
    weekly = changes.groupBy("city", "code", "week_start").agg(
        F.count_distinct("listing_id").alias("distinct_listings"),
        F.count("total_price").alias("listing_days"),
        *_change_count_exprs(),
        avg_unit_price(),
    )
    prev_week_window = (
        Window.partitionBy("city", "code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly = weekly.withColumn(
        "earlier", F.max("avg_unit_price").over(prev_week_window)
    )
    weekly = weekly.withColumn(
        "price_change_pct", percent("avg_unit_price - earlier", "earlier")
    )
    return weekly.join(district_codes, "code").selectExpr(
        "city", "district", "* EXCEPT (city, district, code, earlier)"
    )


def compute_inventory_age(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute daily listing counts and prices per district and age band, based on the site's ``listed_date``."""
    age = F.datediff("snapshot_date", "listed_date")
    band = F.when(age.isNull() | (age < 0), "unknown")
    for name, max_days in AGE_BANDS.items():
        band = band.when(age <= max_days, name)
    district_total = F.sum("listing_count").over(
        Window.partitionBy(*DAY_KEYS, "district")
    )
    return (
        snapshots(
            listings, runs, "district", "listed_date", "total_price", "gross_area"
        )
        .groupBy(*DAY_KEYS, "district", band.otherwise("181+").alias("age_band"))
        .agg(F.count("*").alias("listing_count"), avg_unit_price())
        .withColumn("district_rows", district_total)
        .withColumn("share_pct", percent("listing_count", "district_rows"))
        .select(
            *DAY_KEYS,
            "district",
            "age_band",
            "listing_count",
            "share_pct",
            "avg_unit_price",
        )
    )


def _change_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if(change_type = '{change_type}') AS {change_type}_count")
        for change_type in ("added", "removed", "drop", "rise")
    ]


def _mean_change_expr(change_type: str) -> Column:
    change_pct_sql = f"if(change_type = '{change_type}', change_pct, NULL)"
    return ratio(f"sum({change_pct_sql})", f"count({change_pct_sql})").alias(
        f"mean_{change_type}_pct"
    )


def _mask_levels_below_depth(otherwise: Column) -> dict[str, Column]:
    return {
        name: F.when(F.col("depth") > index, F.col(name)).otherwise(otherwise)
        for index, name in enumerate(PLACE_LEVELS)
    }
