"""The tables maintained by the jobs, stored under a single root directory."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.schemas import Schema
from rooftally.sources.commits import CommitLog, Pinned, Versions
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.tables import (
    CityPartitionedTable,
    DayPartitionedTable,
    UnpartitionedTable,
)
from rooftally.sources.versioned import (
    CompactTable,
    HistoryTable,
    SnapshotTable,
    VersionedTable,
)

T = TypeVar("T", bound=VersionedTable)

SOURCE_FIELD = {"source": "string"}
REJECT_REASON_FIELD = {"reject_reason": "string"}
_MARKER_FIELDS = {
    "stage": "string",
    "from_pages": "boolean",
    "captures": "bigint",
    "to_redo": "boolean",
}


class Warehouse:
    """Tables shared across jobs. Jobs define their own tables with ``by_day``, ``by_city``, etc.

    Snapshots, history and progress markers are versioned. Reports are unversioned, as they can be recomputed.
    If ``root`` is omitted, a new warehouse is created in the session's shared checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        versions: Versions | None = None,
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.log = CommitLog(spark, self.path("commits"))
        self.versions = versions or self.log

        self.snapshots = self.versioned(
            "snapshots", schemas.LISTINGS | SOURCE_FIELD, SnapshotTable
        )
        self.history = self.versioned(
            "history", schemas.DAILY_STATS | SOURCE_FIELD, HistoryTable
        )
        self.district_history = self.versioned(
            "district_history", schemas.DISTRICT_PRICES, HistoryTable
        )
        # Progress markers use a separate log so they survive failed transactions and consume no version numbers.
        progress_log = CommitLog(spark, self.path("progress_commits"))
        self.progress = CompactTable(
            spark,
            self.path("progress"),
            schemas.DAY_FIELDS | _MARKER_FIELDS,
            progress_log,
        )

        self.changes = {
            name: self.by_day(name, schema)
            for name, schema in schemas.CHANGE_TABLES.items()
        }
        self.stats = self.by_day("stats", schemas.DAILY_STATS)
        self.city_trend = self.by_city("city_trend", schemas.CITY_TREND)
        self.district_trend = self.by_city("district_trend", schemas.DISTRICT_TREND)
        self.digests = self.by_day("digests", schemas.DIGESTS)

    @contextmanager
    def publishing(self, label: str) -> Iterator["Warehouse"]:
        """Yield a transactional view of the warehouse whose versioned writes commit atomically on exit."""
        with self.versions.publishing(label) as transaction:
            yield Warehouse(self.spark, self.root, transaction)

    def at(self, version_numbers: Mapping[str, int]) -> "Warehouse":
        """Return a time-travel view: the given cities are pinned to these versions, others to their current one."""
        return Warehouse(
            self.spark,
            self.root,
            Pinned(self.log.current() | self.log.find(version_numbers)),
        )

    def today_and_yesterday(self, run_date: date) -> DataFrame:
        """Read the snapshots for ``run_date`` and the previous day, labeled by ``side`` and bucketed by listing."""
        dates = run_date, run_date - timedelta(days=1)
        snapshots_df = self.snapshots.read_by_bucket(
            {day for day in self.snapshots.days() if day.date in dates}
        )
        side = F.when(F.col("snapshot_date") == run_date, "today").otherwise(
            "yesterday"
        )
        return snapshots_df.select(
            *schemas.LISTING_DAY_KEYS, side.alias("side"), *schemas.LISTING_FIELDS
        )

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/{name}"

    def versioned(
        self, name: str, schema: Schema, table_cls: type[T] = VersionedTable
    ) -> T:
        """Return a table whose city-days are overwritten through the commit log."""
        return table_cls(self.spark, self.path(name), schema, self.versions)

    def by_day(self, name: str, schema: Schema, **options) -> DayPartitionedTable:
        """Return an unversioned table that is overwritten per city-day partition."""
        return DayPartitionedTable(self.spark, self.path(name), schema, **options)

    def by_city(self, name: str, schema: Schema) -> CityPartitionedTable:
        """Return an unversioned table that is overwritten per city partition."""
        return CityPartitionedTable(self.spark, self.path(name), schema)

    def flat(self, name: str, schema: Schema) -> UnpartitionedTable:
        """Return an unversioned, unpartitioned table."""
        return UnpartitionedTable(self.spark, self.path(name), schema)
