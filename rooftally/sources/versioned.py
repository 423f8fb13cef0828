"""Versioned tables for data that cannot be recomputed. Days are overwritten through the commit log.

Each write goes to its own immutable ``write=<id>`` directory, so an existing DataFrame stays
valid regardless of later commits. See :mod:`rooftally.sources.commits`.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import ClassVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rooftally.days import Day, build_day_filter
from rooftally.functions.text import literal
from rooftally.schemas import DAY_FIELDS, Schema, to_ddl
from rooftally.sources.commits import Parts, Version, Versions
from rooftally.sources.files import HIVE_DEFAULT_PARTITION, list_child_names
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import (
    LISTINGS_PER_FILE,
    STORED_CITY_EXPR,
    write_and_collect_days,
    create_empty_df,
    build_city_filter,
    cast_to_schema,
    deduplicate_listings,
)

WRITE_ID_FIELD = {"write": "string"}

# Spark config key for the target maximum number of listings per bucket for one city and date.
BUCKET_SETTING = "spark.rooftally.listingsPerBucket"

# A city's rows in a history table are compacted into one write once they span this many writes.
MAX_WRITES_PER_CITY = 16

# Approximate limit on the dates in a bucketed scan, since one task reads its bucket for all of them.
DATES_PER_BUCKET_SCAN = 7

_PartitionKey = tuple[Day, str]


@dataclass(frozen=True)
class VersionedTable:
    """A table partitioned by write ID, date and city, for data that scales with the number of listings."""

    spark: SparkSession
    path: str
    schema: Schema
    versions: Versions

    partition_by: ClassVar[list[str]] = ["snapshot_date", "city"]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def days(self) -> set[Day]:
        """Return the days in the table, including empty ones."""
        return set(self._parts())

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the given days, or all days by default. An empty result still has the table's schema."""
        return self._scan(_get_non_empty_partitions(self._parts(days))).drop(
            *WRITE_ID_FIELD
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the given dates across all cities."""
        return self.read({day for day in self.days() if day.date in dates})

    def read_versions(self, versions: Iterable[Version]) -> DataFrame:
        """Read several versions, including the ``write`` column. Shared partitions are read once."""
        return self._scan(
            {
                partition
                for version in versions
                for partition in _get_non_empty_partitions(version.parts(self.name))
            }
        )

    def contents(self, versions: Iterable[Version]) -> DataFrame:
        """Return one row per ``version_no`` and day with its ``write`` ID, which is null for empty days."""
        schema = DAY_FIELDS | {"version_no": "int"} | WRITE_ID_FIELD
        rows = [
            (*day, version.number, write_id)
            for version in versions
            for day, write_id in version.parts(self.name).items()
        ]
        if not rows:
            return create_empty_df(self.spark, schema)
        return self.spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=list(schema)), to_ddl(schema)
        )

    def unused_folders(self, versions: Iterable[Version]) -> list[str]:
        """List write directories that none of these versions references: superseded, aborted or in progress."""
        referenced_dirs = {
            f"write={write_id}"
            for version in versions
            for _, write_id in _get_non_empty_partitions(version.parts(self.name))
        }
        return [
            f"{self.path}/{name}"
            for name in list_child_names(self.spark, self.path)
            if name not in referenced_dirs
        ]

    def replace(
        self, df: DataFrame, days: Collection[Day], is_laid_out: bool = False
    ) -> None:
        """Overwrite the given days, and any other days present in ``df``, with the rows of ``df``.

        Set ``is_laid_out`` to skip the shuffle when each day already occupies only a few partitions.
        """
        self._publish(
            df if is_laid_out else df.hint("rebalance", *self.partition_by), days
        )

    def replace_listings(self, df: DataFrame, row_counts: Mapping[Day, int]) -> None:
        """Like :meth:`replace`, but deduplicate listings first. ``row_counts`` estimates the rows per day."""
        self._publish(
            deduplicate_listings(cast_to_schema(df, self.schema), row_counts),
            row_counts.keys(),
        )

    def _parts(self, days: Collection[Day] | None = None) -> Parts:
        partitions = self.versions.parts(self.name)
        return (
            partitions
            if days is None
            else {day: partitions[day] for day in days if day in partitions}
        )

    def _scan(self, partitions: Collection[_PartitionKey]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, self.schema | WRITE_ID_FIELD)
        reader = self.spark.read.schema(to_ddl(self.schema | WRITE_ID_FIELD)).option(
            "basePath", self.path
        )
        return self._of_parts(
            reader.parquet(
                *sorted({self._folder(*partition) for partition in partitions})
            ),
            partitions,
        )

    def _of_parts(
        self, df: DataFrame, partitions: Collection[_PartitionKey]
    ) -> DataFrame:
        columns = [
            STORED_CITY_EXPR if name == "city" else name
            for name in self.schema | WRITE_ID_FIELD
        ]
        return df.selectExpr(*columns).filter(_build_partition_filter(partitions))

    def _folder(self, day: Day, write: str) -> str:
        return f"{self.path}/write={write}/snapshot_date={day.date.isoformat()}"

    def _publish(
        self,
        df: DataFrame,
        days: Collection[Day],
        suffix: str = "",
        save: Callable[[DataFrameWriter], None] = lambda writer: writer.save(),
    ) -> None:
        write_id = uuid4().hex[:16] + suffix

        def write_parquet(observed_df: DataFrame) -> None:
            writer = observed_df.write.format("parquet").partitionBy(self.partition_by)
            save(writer.option("path", f"{self.path}/write={write_id}"))

        with self.versions.publishing(self.name) as transaction:
            written_days = write_and_collect_days(
                cast_to_schema(df, self.schema), write_parquet
            )
            transaction.stage(
                self.name, dict.fromkeys(days) | dict.fromkeys(written_days, write_id)
            )


class CompactTable(VersionedTable):
    """A versioned table with few rows per day. Each write is partitioned by city only."""

    partition_by = ["city"]

    def _folder(self, day: Day, write: str) -> str:
        return f"{self.path}/write={write}"


class HistoryTable(CompactTable):
    """Historical metrics per city, compacted into a few files because they are read in full."""

    def replace(
        self, df: DataFrame, days: Collection[Day], start: DataFrame | None = None
    ) -> None:
        """Overwrite the given days with ``df``, which must not contain rows for other days.

        Cities not yet in the table are seeded with their rows from ``start``. No version is created if
        the rows match what is already stored, so the operation is idempotent.
        """
        with self.versions.publishing(self.name) as transaction:
            table = CompactTable(self.spark, self.path, self.schema, transaction)
            partitions, df = table._parts(), cast_to_schema(df, self.schema)
            if start is not None:
                is_new = ~build_city_filter(
                    {day.city for day in partitions}
                ) & ~build_day_filter(days)
                df = df.union(cast_to_schema(start, self.schema).filter(is_new))
            if days and partitions.keys() >= set(days):
                df, existing_df = materialize(df), table.read(days)
                if df.exceptAll(existing_df).union(existing_df.exceptAll(df)).isEmpty():
                    return
            write_counts = Counter(
                city
                for city, _ in {
                    (day.city, write_id)
                    for day, write_id in _get_non_empty_partitions(partitions)
                }
            )
            fragmented_cities = {
                day.city
                for day in days
                if write_counts[day.city] >= MAX_WRITES_PER_CITY
            }
            if days_to_compact := {
                day for day in partitions if day.city in fragmented_cities
            } - set(days):
                df = df.union(table.read(days_to_compact))
            table.replace(df, days)


class SnapshotTable(VersionedTable):
    """Listing snapshots, bucketed and sorted by listing ID so that days can be compared without a shuffle.

    The bucket count is a power of two sized for the largest day so far, and is encoded in the write ID.
    """

    def replace(self, df: DataFrame, days: Mapping[Day, int]) -> None:
        """Overwrite the given days with ``df``. ``days`` maps each day to its estimated row count."""
        self._replace_in_buckets(df, days, lambda partitioned_df: partitioned_df)

    def replace_listings(self, df: DataFrame, row_counts: Mapping[Day, int]) -> None:
        self._replace_in_buckets(
            df, row_counts, lambda partitioned_df: partitioned_df.distinct()
        )

    def read_by_bucket(self, days: Collection[Day]) -> DataFrame:
        """Like :meth:`read`, but with one task per bucket, so grouping by listing needs no shuffle.

        Each task reads its bucket for all requested days, so request only a few dates. Spark gets
        bucketing metadata only from the catalog, so the directories are registered as an external
        table. Falls back to a regular scan if the days were written with different bucket counts.
        """
        return self._scan_by_bucket(_get_non_empty_partitions(self._parts(days))).drop(
            *WRITE_ID_FIELD
        )

    def read_replaced(
        self, old_versions: Iterable[Version], new_versions: Iterable[Version]
    ) -> DataFrame:
        """Read the old and new rows of days that differ between two sets of versions, flagged by ``is_new``.

        Changed days are identified from commit metadata, so no others are scanned. Uses a bucketed
        scan when only a few dates differ.
        """
        old, new = (
            {
                partition
                for version in versions
                for partition in _get_non_empty_partitions(version.parts(self.name))
            }
            for versions in (old_versions, new_versions)
        )
        use_bucketed_scan = (
            len({day.date for day, _ in old ^ new}) <= DATES_PER_BUCKET_SCAN
        )
        df = (self._scan_by_bucket if use_bucketed_scan else self._scan)(old ^ new)
        return df.withColumn(
            "is_new", _build_partition_filter(new - old) if new - old else F.lit(False)
        ).drop(*WRITE_ID_FIELD)

    def _scan_by_bucket(self, partitions: Collection[_PartitionKey]) -> DataFrame:
        bucket_counts = {_parse_bucket_count(write_id) for _, write_id in partitions}
        if len(bucket_counts) != 1:
            return self._scan(partitions)
        (num_buckets,) = bucket_counts
        table_name = f"rooftally_{self.name}_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}_{num_buckets}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(self.schema | WRITE_ID_FIELD)}) USING parquet
            PARTITIONED BY (write, snapshot_date, city)
            CLUSTERED BY (listing_id) SORTED BY (listing_id) INTO {num_buckets} BUCKETS
            LOCATION {literal(self.path)}"""
        )
        partition_specs = [
            f"PARTITION (write = '{write_id}', snapshot_date = '{day.date}', city = {literal(day.city or HIVE_DEFAULT_PARTITION)})"
            for day, write_id in sorted(partitions)
        ]
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return self._of_parts(self.spark.table(table_name), partitions)

    def _replace_in_buckets(
        self,
        df: DataFrame,
        row_counts: Mapping[Day, int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if not row_counts:
            return
        required_buckets = max(row_counts.values()) / int(
            self.spark.conf.get(BUCKET_SETTING, str(LISTINGS_PER_FILE))
        )
        existing_bucket_counts = [
            _parse_bucket_count(write_id)
            for _, write_id in _get_non_empty_partitions(self._parts())
        ]
        num_buckets = 1 << math.ceil(
            math.log2(max(1, required_buckets, *existing_bucket_counts))
        )

        def save_bucketed(writer: DataFrameWriter) -> None:
            # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
            table_name = f"rooftally_write_{uuid4().hex}"
            writer.bucketBy(num_buckets, "listing_id").sortBy("listing_id").saveAsTable(
                table_name
            )
            df.sparkSession.sql(f"DROP TABLE {table_name}")

        # Match Spark's own bucket assignment so that each bucket of a day is written as a single file.
        bucketed_df = cast_to_schema(df, self.schema).withColumn(
            "_bucket", F.expr(f"pmod(hash(listing_id), {num_buckets})")
        )
        self._publish(
            transform(bucketed_df.repartition(*self.partition_by, "_bucket")),
            row_counts.keys(),
            f"-{num_buckets}",
            save_bucketed,
        )


def _get_non_empty_partitions(partitions: Parts) -> set[_PartitionKey]:
    return {(day, write_id) for day, write_id in partitions.items() if write_id}


def _parse_bucket_count(write: str) -> int:
    return int(write.rpartition("-")[2])


def _build_partition_filter(partitions: Collection[_PartitionKey]) -> Column:
    keys = ", ".join(
        literal(f"{write_id}/{day.date.isoformat()}/{day.city}")
        for day, write_id in sorted(partitions)
    )
    return F.expr(f"concat(write, '/', string(snapshot_date), '/', city) IN ({keys})")
