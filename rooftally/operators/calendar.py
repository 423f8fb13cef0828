"""The run calendar: finished runs, their order, and their snapshots.

An interrupted run may have left partial rows, so only days with a completion marker in ``runs`` have
a snapshot. A finished day without rows is an empty snapshot, not a missing one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.days import Day, collect_days, build_day_filter
from rooftally.operators.joins import join_dimension
from rooftally.schemas import DAY_KEYS, LISTING_DAY_KEYS

# Matches rows for which a price per square metre can be computed.
IS_PRICED = "total_price > 0 AND gross_area > 0"


def build_run_calendar(runs_df: DataFrame) -> DataFrame:
    """Return one row per finished day, with its position among its city's finished days.

    ``day_no`` is the 1-based position and ``days_after`` is the number of later finished days.
    ``previous_run`` and ``next_run`` are the adjacent finished days, regardless of gaps. ``yesterday`` is
    the previous calendar date if that also finished; a day-over-day comparison requires it.
    """
    # A join would push this null filter into its own branch only. Applying it here lets all branches reuse one shuffle.
    return (
        runs_df.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.expr("sort_array(collect_set(snapshot_date)) AS dates"))
        .selectExpr("city", "dates", "posexplode(dates) AS (place, snapshot_date)")
        .selectExpr(
            *DAY_KEYS,
            "place + 1 AS day_no",
            "size(dates) - place - 1 AS days_after",
            "get(dates, place - 1) AS previous_run",
            "get(dates, place + 1) AS next_run",
        )
        .selectExpr(
            "*", "if(previous_run = snapshot_date - 1, previous_run, NULL) AS yesterday"
        )
    )


def get_comparable_days(runs_df: DataFrame) -> DataFrame:
    """Return the finished days whose previous calendar day also finished."""
    return (
        build_run_calendar(runs_df)
        .filter("yesterday IS NOT NULL")
        .select(*DAY_KEYS, "yesterday")
    )


def get_latest_days(runs_df: DataFrame) -> set[Day]:
    """Return each city's latest finished day."""
    return collect_days(
        runs_df.groupBy("city").agg(F.max("snapshot_date").alias("snapshot_date"))
    )


def filter_finished_days(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Keep only the rows from finished days, without deduplicating them."""
    return join_dimension(df, runs_df.select(DAY_KEYS), DAY_KEYS, "semi")


def snapshots(listings_df: DataFrame, runs_df: DataFrame, *fields: str) -> DataFrame:
    """Return the key and the given fields of each listing on each finished day, deduplicated."""
    return (
        filter_finished_days(listings_df, runs_df)
        .selectExpr(*LISTING_DAY_KEYS, *fields)
        .distinct()
    )


def current_listings(
    listings_df: DataFrame, runs_df: DataFrame, *fields: str
) -> DataFrame:
    """Return the key and the given fields from each city's latest snapshot. Other days are not scanned."""
    return (
        listings_df.filter(build_day_filter(get_latest_days(runs_df)))
        .selectExpr(*LISTING_DAY_KEYS, *fields)
        .distinct()
    )


def audit_calendar(listings_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Classify every date in each city's date range as ``finished``, ``empty``, ``stopped`` or ``missed``."""
    row_counts_df = (
        listings_df.groupBy(LISTING_DAY_KEYS)
        .agg(F.count("*").alias("copies"))
        .groupBy(DAY_KEYS)
        .agg(
            F.count("*").alias("row_count"), F.expr("sum(copies - 1) AS repeated_rows")
        )
    )
    markers_df = runs_df.selectExpr(*DAY_KEYS, "true AS marked").distinct()
    city_window = Window.partitionBy("city").orderBy("snapshot_date")
    observed_days_df = row_counts_df.join(markers_df, DAY_KEYS, "full").withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(city_window),
            "previous_marked": F.lag("marked").over(city_window),
        }
    )
    # Fill date gaps: each observed day also generates the missed days since the previous observed day.
    date_range_sql = (
        "sequence(coalesce(previous_date + 1, snapshot_date), snapshot_date)"
    )
    return observed_days_df.selectExpr(
        "*", f"explode({date_range_sql}) AS day"
    ).selectExpr(
        "city",
        "day AS snapshot_date",
        """CASE WHEN day < snapshot_date THEN 'missed'
                WHEN marked IS NULL THEN 'stopped'
                WHEN row_count IS NULL THEN 'empty'
                ELSE 'finished' END AS status""",
        "if(day < snapshot_date, 0, coalesce(row_count, 0)) AS row_count",
        "if(day < snapshot_date, 0, coalesce(repeated_rows, 0)) AS repeated_rows",
        "(marked AND previous_marked AND previous_date + 1 = snapshot_date) IS TRUE AS comparable",
    )
