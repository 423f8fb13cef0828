"""Maintain per-listing state incrementally by merging only finished days that are not yet loaded."""

from collections import Counter
from collections.abc import Callable, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.days import Day, days_to_df, build_day_filter
from rooftally.operators import merges
from rooftally.operators.calendar import build_run_calendar
from rooftally.operators.joins import join_dimension
from rooftally.schemas import DAY_FIELDS, Schema
from rooftally.sources.scratch import materialize
from rooftally.sources.warehouse import Warehouse

# Each city's watermark is stored in its rows so that the two stay consistent if a load is interrupted.
_LOAD_PROGRESS_SCHEMA = {"loaded_through": "date", "days_loaded": "int"}


class ListingState:
    """A state table partitioned by city, with the operator that merges new snapshots into it."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: Schema,
        merge_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    ):
        self._table = warehouse.by_city(name, schema | _LOAD_PROGRESS_SCHEMA)
        self._merge = merge_fn

    def read(self) -> DataFrame:
        """Return the stored state without the load progress columns."""
        return self._table.read().drop(*_LOAD_PROGRESS_SCHEMA)

    def load(self, listings: DataFrame, finished_days: Set[Day]) -> set[Day]:
        """Bring the state up to date with all finished days and return the days that were merged.

        Cities with no new days are skipped, so loading is idempotent. A city with a late-arriving
        day before its watermark is rebuilt from all of its days.
        """
        spark = self._table.spark
        state = self._table.read()
        progress_rows = (
            state.groupBy("city")
            .agg(*[F.max(name) for name in _LOAD_PROGRESS_SCHEMA])
            .collect()
        )
        watermarks = {city: date for city, date, _ in progress_rows}
        expected_counts = Counter(
            day.city
            for day in finished_days
            if day.date <= watermarks.get(day.city, day.date)
        )
        incremental_cities = sorted(
            city
            for city, _, days_loaded in progress_rows
            if expected_counts[city] <= days_loaded
        )
        pending_days = {
            day
            for day in finished_days
            if day.city not in incremental_cities or day.date > watermarks[day.city]
        }
        if not pending_days:
            return pending_days

        merged = self._merge(
            state.filter(
                F.col("city").isin(
                    sorted({day.city for day in pending_days} & set(incremental_cities))
                )
            ),
            listings.filter(build_day_filter(pending_days)),
            build_run_calendar(days_to_df(spark, pending_days)),
        )
        updated_progress = (
            days_to_df(spark, finished_days)
            .groupBy("city")
            .agg(
                F.max("snapshot_date").alias("loaded_through"),
                F.count("*").alias("days_loaded"),
            )
        )
        self._store(join_dimension(merged, updated_progress, ["city"]), pending_days)
        return pending_days

    def _store(self, merged: DataFrame, days: Set[Day]) -> None:
        self._table.replace_cities(merged, {day.city for day in days})


class PriceVersions(ListingState):
    """SCD Type 2 price history that keeps only each listing's latest version as state.

    Closed versions are partitioned by ``valid_to``, so a load never reads or rewrites the files of
    versions closed by earlier loads.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            "latest_price_versions",
            merges.PRICE_VERSIONS_SCHEMA,
            merges.merge_price_versions,
        )
        self.closed = warehouse.by_day(
            "closed_price_versions", merges.PRICE_VERSIONS_SCHEMA | DAY_FIELDS
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter("valid_to IS NULL")
            .unionByName(self.closed.read().drop("snapshot_date"))
        )

    def _store(self, merged: DataFrame, days: Set[Day]) -> None:
        merged = materialize(merged)
        # The state table holds the watermark, so write it last: an interrupted load is then retried in full.
        self.closed.replace(
            merged.withColumn("snapshot_date", F.col("valid_to")).filter(
                build_day_filter(days)
            ),
            days,
        )
        super()._store(merged.filter("is_latest"), days)


def current_listings(warehouse: Warehouse) -> ListingState:
    """Return the state table of every listing ever seen, with its latest values and whether it is still active."""
    return ListingState(
        warehouse,
        "current_listings",
        merges.CURRENT_LISTINGS_SCHEMA,
        merges.merge_current,
    )


def create_price_versions(warehouse: Warehouse) -> PriceVersions:
    """Return the state table of each listing's asking price versions and their validity dates."""
    return PriceVersions(warehouse)
