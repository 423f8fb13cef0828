"""Build daily reports from snapshots and publish them to the history, trend and digest tables."""

from collections.abc import Collection, Iterator, Set
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.days import (
    Day,
    days_to_df,
    collect_days,
    get_latest_days,
    build_day_filter,
)
from rooftally.operators import diff, history, stats
from rooftally.operators.joins import TableSize, materialize_with_size
from rooftally.parallel import run_concurrently
from rooftally.schemas import DAY_KEYS
from rooftally.sources.inputs import Inputs
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import DayPartitionedTable, build_city_filter
from rooftally.sources.versioned import DATES_PER_BUCKET_SCAN
from rooftally.sources.warehouse import Warehouse

# Long backfills run in batches to limit the number of changes looked up at once.
DATES_PER_PASS = 64


def get_affected_days(changed_days: Set[Day], finished_days: Set[Day]) -> set[Day]:
    """Return the finished days whose reports depend on a changed day: the day itself and the day after."""
    return {
        day
        for changed_day in changed_days
        for day in (changed_day, changed_day.after)
        if day in finished_days
    }


def get_required_days(days: Set[Day], finished_days: Set[Day]) -> set[Day]:
    """Return the finished days whose snapshots are needed to build the reports for ``days``."""
    return {
        day
        for report_day in days
        for day in (report_day, report_day.before)
        if day in finished_days
    }


def build_day_pairs(
    spark: SparkSession, days: Set[Day], finished_days: Set[Day]
) -> DataFrame:
    """Return the days with a ``yesterday`` column, which is null unless the previous day finished."""
    is_comparable = build_day_filter(
        {day for day in days if day.before in finished_days}
    )
    return days_to_df(spark, days).withColumn(
        "yesterday", F.when(is_comparable, F.expr("snapshot_date - 1"))
    )


def compare_stored_snapshots(
    warehouse: Warehouse, days: Set[Day], *fields: str
) -> DataFrame:
    """Run ``diff.compare_snapshots`` on stored days and their previous days, by bucket to avoid a shuffle."""
    stored_days = warehouse.snapshots.days()

    def compare_batch(batch: Set[Day]) -> DataFrame:
        snapshots = warehouse.snapshots.read_by_bucket(
            get_required_days(batch, stored_days)
        )
        return diff.compare_snapshots(
            snapshots, build_day_pairs(warehouse.spark, batch, stored_days), *fields
        )

    return reduce(
        DataFrame.union,
        map(compare_batch, [*batch_days(days, DATES_PER_BUCKET_SCAN)] or [days]),
    )


def load_snapshots(
    inputs: Inputs, warehouse: Warehouse, days: Set[Day]
) -> tuple[DataFrame, set[Day]]:
    """Return the snapshot rows needed to report on ``days``, and the finished days they cover.

    Small sets of dates are read by bucket so they can be compared without a shuffle. If a previous
    day is missing from the warehouse, fall back to its input snapshot, provided that run finished.
    """
    warehouse_days = get_required_days(days, warehouse.snapshots.days())
    missing_days = {day.before for day in days} - warehouse_days
    fallback_days = missing_days & collect_days(inputs.runs) if missing_days else set()
    use_bucket_scan = (
        not fallback_days and len({day.date for day in days}) <= DATES_PER_BUCKET_SCAN
    )
    snapshots = (
        warehouse.snapshots.read_by_bucket
        if use_bucket_scan
        else warehouse.snapshots.read
    )(warehouse_days).drop("source")
    if fallback_days:
        snapshots = snapshots.unionByName(
            inputs.listings.filter(build_day_filter(fallback_days))
        )
    return snapshots, warehouse_days | fallback_days


def read_input_site_stats(inputs: Inputs) -> DataFrame:
    """Read the site-reported deals and counters for each finished input day."""
    deals = stats.get_catalog_deals(
        inputs.runs, inputs.districts, inputs.district_deals
    )
    return stats.combine_site_stats(deals, inputs.market_counters)


def read_warehouse_site_stats(warehouse: Warehouse, days: Set[Day]) -> DataFrame:
    """Read the deals and counters for ``days`` from the history, falling back to the daily reports."""
    published_days = (
        collect_days(warehouse.history.read(days).filter("source != 'sheet'"))
        if warehouse.history.days()
        else set()
    )
    stored_stats = (
        warehouse.history.read(published_days)
        .drop("source")
        .union(warehouse.stats.read(days - published_days))
    )
    return stored_stats.select(*DAY_KEYS, *schemas.SITE_METRICS)


def write_reports(
    warehouse: Warehouse,
    listings: DataFrame,
    days: Set[Day],
    finished_days: Set[Day],
    site_stats: DataFrame | None = None,
) -> None:
    """Overwrite the four change tables and the statistics for ``days`` only.

    A day is compared only if the previous day is in ``finished_days``. If ``site_stats`` is omitted,
    the site metrics already in the warehouse are preserved.
    """
    for batch in batch_days(days, DATES_PER_PASS):
        _write_pass(warehouse, listings, batch, finished_days, site_stats)


def batch_days(days: Set[Day], dates_per_batch: int) -> Iterator[set[Day]]:
    """Yield the days in batches of at most ``dates_per_batch`` distinct dates, oldest first."""
    dates = sorted({day.date for day in days})
    for start in range(0, len(dates), dates_per_batch):
        batch_dates = set(dates[start : start + dates_per_batch])
        yield {day for day in days if day.date in batch_dates}


def compute_collapsed_changes(
    listings: DataFrame, days: Set[Day], finished_days: Set[Day]
) -> tuple[DataFrame, DataFrame, TableSize]:
    """Return the inputs shared by all reports: :func:`build_day_pairs`, the collapsed changes and their size."""
    day_pairs = build_day_pairs(listings.sparkSession, days, finished_days)
    changes = diff.compare_snapshots(listings, day_pairs, "unit_price", "gross_area")
    return day_pairs, *materialize_with_size(
        diff.collapse_unchanged(
            changes,
            build_day_filter({day for day in days if day.before in finished_days}),
        )
    )


def _write_pass(
    warehouse: Warehouse,
    listings: DataFrame,
    days: Set[Day],
    finished_days: Set[Day],
    site_stats: DataFrame | None,
) -> None:
    spark, listings = warehouse.spark, listings.filter(
        build_day_filter(get_required_days(days, finished_days))
    )
    day_pairs, changes, size = compute_collapsed_changes(listings, days, finished_days)

    def write_change_tables() -> None:
        # Partition the changed rows by day once and reuse the result for every change table.
        changed_rows = materialize(
            diff.fetch_changed_rows(listings, changes, size).hint(
                "rebalance", *DayPartitionedTable.partition_by
            )
        )

        def write_table(name: str) -> None:
            warehouse.changes[name].replace(
                diff.build_change_table(changed_rows, name), days, is_laid_out=True
            )

        run_concurrently(
            spark, *[partial(write_table, name) for name in warehouse.changes]
        )

    def write_statistics() -> None:
        reported_stats = (
            read_warehouse_site_stats(warehouse, days)
            if site_stats is None
            else site_stats
        )
        warehouse.stats.replace(
            stats.compute_day_stats_from_collapsed(changes, day_pairs, reported_stats),
            days,
            is_laid_out=True,
        )

    run_concurrently(spark, write_change_tables, write_statistics)


def add_source(metrics: DataFrame, from_pages: Set[Day]) -> DataFrame:
    """Add the history's ``source`` column to metrics that did not come from the legacy sheets."""
    return metrics.withColumn(
        "source", F.when(build_day_filter(from_pages), "pages").otherwise("computed")
    )


def update_history(
    warehouse: Warehouse,
    sheets: DataFrame,
    daily: DataFrame,
    days: Set[Day],
    from_pages: Set[Day] = frozenset(),
) -> None:
    """Upsert the daily statistics into the history, seeding each new city from its legacy sheets."""
    seed_stats = history.sheet_stats(sheets).withColumn("source", F.lit("sheet"))
    warehouse.history.replace(add_source(daily, days & from_pages), days, seed_stats)


def update_district_history(
    warehouse: Warehouse, sheets: DataFrame, prices: DataFrame, days: Collection[Day]
) -> None:
    """Upsert district prices into the history, seeded from the sheets. Each day fully overwrites its sheet rows."""
    warehouse.district_history.replace(
        prices, days, history.sheet_district_prices(sheets)
    )


def publish(
    warehouse: Warehouse,
    sheets: DataFrame,
    catalog: DataFrame,
    days: Set[Day],
    from_pages: Set[Day] = frozenset(),
) -> None:
    """Update the history, trends and digests from the stored snapshots and statistics for ``days``.

    City and district history are committed atomically in a single version.
    """
    spark = warehouse.spark
    daily = warehouse.stats.read(days)

    def publish_districts() -> None:
        prices = stats.district_prices(
            warehouse.snapshots.read(days), days_to_df(spark, days), catalog
        )
        update_district_history(staging, sheets, prices, days)

    with warehouse.publishing("history") as staging:
        run_concurrently(
            spark,
            publish_districts,
            partial(update_history, staging, sheets, daily, days, from_pages),
            partial(
                warehouse.digests.replace, history.digest(daily), days, is_laid_out=True
            ),
        )
    write_trends(warehouse, {day.city for day in days})


def write_trends(warehouse: Warehouse, cities: Set[str]) -> None:
    """Rebuild the chart series for the given cities from their history."""
    city_history = warehouse.history.read().filter(build_city_filter(cities))

    def write_district_trend() -> None:
        latest_days = get_latest_days(
            collect_days(city_history.filter("source != 'sheet'"))
        )
        prices = warehouse.district_history.read().filter(build_city_filter(cities))
        warehouse.district_trend.replace_cities(
            history.district_trend(
                prices, prices.filter(build_day_filter(latest_days))
            ),
            cities,
        )

    def write_city_trend() -> None:
        warehouse.city_trend.replace_cities(history.city_trend(city_history), cities)

    run_concurrently(warehouse.spark, write_district_trend, write_city_trend)
