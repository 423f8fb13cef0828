"""Unversioned tables: partitioned directories with a declared schema, overwritten by partition.

Replacing data uses Spark's dynamic partition overwrite. New files are staged and committed only after
every task succeeds, so a lost executor or a failed job leaves existing rows intact, and the new rows
can be derived from the existing ones. The commit itself is not atomic, so data that cannot be
recomputed belongs in :mod:`rooftally.sources.versioned`.

Each overwrite tracks which partitions received rows. Partitions left empty get a schema-only file.
"""

import json
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.days import Day, build_day_filter
from rooftally.parallel import parallel_small_writes, run_concurrently
from rooftally.schemas import DAY_KEYS, Schema, to_ddl
from rooftally.sources.files import (
    list_child_names,
    is_directory,
    get_partition_dir_name,
    partition_value,
)

# Spark reads an empty-string partition value back as null, but city is never null.
STORED_CITY_EXPR = "coalesce(city, '') AS city"

# Approximate maximum number of listings that one task deduplicates and writes.
LISTINGS_PER_FILE = 500_000

_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )


def write_and_collect_partitions(
    df: DataFrame,
    partition_columns: Sequence[str],
    write_fn: Callable[[DataFrame], None],
) -> list[list[str]]:
    """Write ``df`` with ``write_fn`` and return the distinct partition values written, as strings."""
    observation = Observation()
    with parallel_small_writes(df.sparkSession):
        write_fn(
            df.observe(
                observation,
                F.expr(
                    f"to_json(collect_set(struct({', '.join(partition_columns)}))) AS found"
                ),
            )
        )
    return [
        [values[name] for name in partition_columns]
        for values in json.loads(observation.get["found"])
    ]


def write_and_collect_days(
    df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> set[Day]:
    """Write ``df`` with ``write_fn`` and return the days that received rows."""
    return {
        Day(city, date.fromisoformat(date_str))
        for city, date_str in write_and_collect_partitions(df, DAY_KEYS, write_fn)
    }


@dataclass(frozen=True)
class UnpartitionedTable:
    """An unpartitioned Parquet table."""

    spark: SparkSession
    path: str
    schema: Schema

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return is_directory(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows. An interrupted job may append them twice, so readers must deduplicate."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        cast_to_schema(df, self.schema).hint("rebalance").write.save(
            self.path, "parquet", mode
        )


@dataclass(frozen=True)
class _PartitionedTable:
    """Base class for tables partitioned by day or by city."""

    spark: SparkSession
    path: str
    schema: Schema
    file_format: str = "parquet"
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    partition_by: ClassVar[list[str]]

    def append(self, df: DataFrame, is_laid_out: bool = False) -> None:
        """Append rows. Set ``is_laid_out`` to skip the shuffle if ``df`` is already partitioned for writing."""
        with parallel_small_writes(df.sparkSession):
            self._write(df if is_laid_out else self._rebalanced(df), "append")

    def _folders(self) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        return [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).format(self.file_format)
        reader = reader.options(basePath=self.path, **self.read_options)
        columns = [STORED_CITY_EXPR if name == "city" else name for name in self.schema]
        return reader.load(
            [f"{self.path}/{name}" for name in partition_dirs]
        ).selectExpr(*columns)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        return df.hint("rebalance", *self.partition_by)

    def _write(
        self, df: DataFrame, mode: str = "overwrite", order: Sequence[Column | str] = ()
    ) -> None:
        if order:
            df = df.sortWithinPartitions(*self.partition_by, *order)
        writer = cast_to_schema(df, self.schema).write.options(
            partitionOverwriteMode="dynamic", **self.write_options
        )
        writer.save(self.path, self.file_format, mode, self.partition_by)

    def _write_no_rows(self, partitions: Collection[Sequence[str]]) -> None:
        """Overwrite each partition with a schema-only file so that any reader can still infer the schema."""
        data_schema = {
            name: data_type
            for name, data_type in self.schema.items()
            if name not in self.partition_by
        }

        def write_empty_partition(partition: Sequence[str]) -> None:
            partition_dir = "/".join(
                get_partition_dir_name(self.spark, *pair)
                for pair in zip(self.partition_by, partition)
            )
            writer = create_empty_df(self.spark, data_schema).write.options(
                **_NO_SUCCESS_FILE_OPTIONS, **self.write_options
            )
            writer.save(f"{self.path}/{partition_dir}", self.file_format, "overwrite")

        if partitions:
            run_concurrently(
                self.spark,
                *[
                    partial(write_empty_partition, partition)
                    for partition in partitions
                ],
            )


@dataclass(frozen=True)
class DayPartitionedTable(_PartitionedTable):
    """A table partitioned by date and city, for data that scales with the number of listings.

    Date is the top-level partition, so reading a few days avoids listing files for other dates. With
    ``shows_empty_days``, a day gets a schema-only file even if it never had rows.
    """

    shows_empty_days: bool = False

    partition_by = ["snapshot_date", "city"]

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the given days, or all days by default. An empty result still has the table's schema."""
        if days is None:
            return self._scan(self._folders())
        return self._scan(list(self._date_folders(days))).filter(build_day_filter(days))

    def days_among(self, days: Collection[Day]) -> set[Day]:
        """Return the subset of ``days`` that have an existing partition."""
        return set(days) & {
            Day(partition_value(name), snapshot_date)
            for date_dir, snapshot_date in self._date_folders(days).items()
            for name in list_child_names(self.spark, f"{self.path}/{date_dir}")
            if name.startswith("city=")
        }

    def replace(
        self,
        df: DataFrame,
        days: Collection[Day],
        is_laid_out: bool = False,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite ``days`` with ``df``, which must contain only those days, sorting each file by ``order``.

        Set ``is_laid_out`` to skip the shuffle if each day already spans only a few Spark partitions.
        """
        self._replace(df if is_laid_out else self._rebalanced(df), days, order)

    def replace_in_order(
        self, df: DataFrame, days: Collection[Day], *order: Column | str
    ) -> None:
        """Like :meth:`replace`, but sort each day globally across its files, in file name order.

        Range partitioning samples ``df`` to split large days, so materialize it first.
        """
        self._replace(df.repartitionByRange(*self.partition_by, *order), days, order)

    def replace_listings(
        self,
        df: DataFrame,
        row_counts: Mapping[Day, int],
        rows_per_file: int = LISTINGS_PER_FILE,
    ) -> None:
        """Like :meth:`replace`, but deduplicate listings first, given approximate row counts per day."""
        self._replace(
            deduplicate_listings(
                cast_to_schema(df, self.schema), row_counts, rows_per_file
            ),
            row_counts.keys(),
        )

    def _replace(
        self, df: DataFrame, days: Collection[Day], order: Sequence[Column | str] = ()
    ) -> None:
        if not days:
            return
        written_days = write_and_collect_days(df, partial(self._write, order=order))
        empty_days = set(days) - written_days
        if empty_days and not self.shows_empty_days:
            empty_days = (
                self.days_among(empty_days)
                if written_days or self._folders()
                else {min(days)}
            )
        self._write_no_rows([(day.date.isoformat(), day.city) for day in empty_days])

    def _date_folders(self, days: Iterable[Day]) -> dict[str, date]:
        dates_by_dir = {
            f"snapshot_date={day.date.isoformat()}": day.date for day in days
        }
        return {
            name: dates_by_dir[name] for name in self._folders() if name in dates_by_dir
        }


class CityPartitionedTable(_PartitionedTable):
    """A table partitioned by city, for daily metrics and for state with no date column."""

    partition_by = ["city"]

    def read(self) -> DataFrame:
        """Read all rows. An empty result still has the table's schema."""
        return self._scan(self._folders())

    def replace(self, df: DataFrame, days: Collection[Day]) -> None:
        """Overwrite ``days`` with ``df``, which must contain only those days. Other days are preserved."""
        cities = {day.city for day in days}
        retained_df = self.read().filter(
            build_city_filter(cities) & ~build_day_filter(days)
        )
        self.replace_cities(cast_to_schema(df, self.schema).union(retained_df), cities)

    def replace_cities(self, df: DataFrame, cities: Collection[str]) -> None:
        """Overwrite the partitions for ``cities``, and for any other city present in ``df``."""
        written_cities = {
            city
            for (city,) in write_and_collect_partitions(
                self._rebalanced(df), ["city"], self._write
            )
        }
        if empty_cities := set(cities) - written_cities:
            existing_cities = set(map(partition_value, self._folders()))
            self._write_no_rows(
                [
                    [city]
                    for city in (
                        empty_cities & existing_cities
                        if existing_cities
                        else [min(empty_cities)]
                    )
                ]
            )


def deduplicate_listings(
    listings_df: DataFrame,
    row_counts: Mapping[Day, int],
    rows_per_file: int = LISTINGS_PER_FILE,
) -> DataFrame:
    """Deduplicate listings and partition them for writing in a single shuffle.

    Each day is hash-bucketed by listing ID, with the bucket count sized for the city's largest day. Rows
    for the same listing and day are exact duplicates, so sorting by ID finds them without hashing or
    comparing full rows. The sort key starts with the partition columns, so the write needs no extra sort.
    """
    buckets_by_city: dict[str, int] = {}
    for (city, _), row_count in row_counts.items():
        buckets_by_city[city] = max(
            buckets_by_city.get(city, 1), math.ceil(row_count / rows_per_file)
        )
    num_buckets = F.coalesce(
        *[
            F.when(F.col("city") == city, n)
            for city, n in buckets_by_city.items()
            if n > 1
        ],
        F.lit(1),
    )
    bucketed_df = listings_df.withColumn(
        "_bucket", F.pmod(F.xxhash64("listing_id"), num_buckets)
    )
    row_num = F.row_number().over(
        Window.partitionBy(
            *DayPartitionedTable.partition_by, "_bucket", "listing_id"
        ).orderBy("listing_id")
    )
    numbered_df = bucketed_df.repartition(
        *DayPartitionedTable.partition_by, "_bucket"
    ).withColumn("_copy", row_num)
    return numbered_df.filter("_copy = 1").drop("_bucket", "_copy")


def build_city_filter(cities: Iterable[str]) -> Column:
    """Build a predicate that matches rows in the given cities."""
    return F.col("city").isin(sorted(cities))
