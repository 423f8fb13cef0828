"""Size-aware join strategies that handle large inputs and skewed keys."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from rooftally.sources.files import estimate_size_bytes
from rooftally.sources.scratch import materialize

# Session config for the maximum measured size, in bytes, of a broadcast table.
BROADCAST_BYTES_CONF = "spark.rooftally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Session config for the maximum Bloom filter size. Up to that limit, filters use FILTER_BITS_PER_KEY bits per key.
FILTER_BYTES_CONF = "spark.rooftally.filterBytes"
DEFAULT_FILTER_BYTES = 256 << 20
FILTER_BITS_PER_KEY = 10

_BYTES_PER_FIELD = 16

# Assumed ratio of in-memory size to file size for tables that have not been measured.
_COMPRESSION_RATIO = 64

# Limit parallelism: each task that reads the keys builds a full-size filter, and a single task merges them.
_NUM_FILTER_BUILDERS = 32

_runtime_filter_lock = threading.Lock()


class TableSize(NamedTuple):
    """The measured row count and size in bytes of a table."""

    rows: int
    bytes: int


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, TableSize]:
    """Materialize a table and measure its size in the same job."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({field.name})), 0)")
    observation = Observation()
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0) AS bytes"
    )
    return materialize(table.observe(observation, *metrics)), TableSize(
        **observation.get
    )


def fetch_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    size: TableSize | None = None,
) -> DataFrame:
    """Join a selective set of keys to their wide rows and deduplicate, avoiding a shuffle of unmatched rows.

    ``keys_df`` goes through :func:`materialize_with_size` unless the caller has done so and passes its ``size``.
    If it is too large to broadcast, Spark's runtime Bloom filter drops unmatched rows right after the scan.
    The filter is sized for the measured key count, so about 1% of unmatched rows are still shuffled.
    """
    keys = list(keys)
    if size is None:
        keys_df, size = materialize_with_size(keys_df)
    if size.bytes <= _get_broadcast_limit(keys_df):
        return rows.join(F.broadcast(keys_df), keys).distinct()

    # Spark builds the filter on a single join key, so put a hash of all keys first. It also requires a
    # predicate on the filter's creation side, so add one that is always true.
    key_hash = F.xxhash64(*keys)
    hashed_keys = materialize(
        keys_df.withColumn("_code", key_hash).coalesce(_NUM_FILTER_BUILDERS)
    )
    hashed_keys = hashed_keys.filter(F.col("_code") >= -(1 << 63))
    joined = rows.withColumn("_code", key_hash).join(
        hashed_keys.hint("merge"), ["_code", *keys]
    )
    with _runtime_filter(rows.sparkSession, size.rows):
        return materialize(joined.distinct().drop("_code"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: TableSize | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    ``table`` goes through :func:`materialize_with_size` unless the caller has done so and passes its ``size``.
    Small tables are broadcast; large ones use :func:`salted_join`.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if size is None:
        table, size = materialize_with_size(table)
    if can_broadcast(table, size):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def can_broadcast(table: DataFrame, size: TableSize) -> bool:
    """Return whether a measured table is small enough for :func:`lookup_join` to broadcast it."""
    return size.bytes <= _get_broadcast_limit(table)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across several tasks.

    Only the ``table`` rows with hot keys are replicated. ``rows`` is read twice, first to count rows per key.
    """
    keys = list(keys)
    hot_keys = F.broadcast(_find_hot_keys(rows, keys))
    num_salts = F.coalesce("_tasks", F.lit(1))
    # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is stable across task retries.
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *[field.name for field in rows.schema if _is_hashable_type(field.dataType)],
    )
    # Null keys never match, so their rows can go to any partition.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    salt = F.when(F.expr(keys_not_null), F.pmod(row_hash, num_salts)).otherwise(
        row_hash
    )
    salted = rows.join(hot_keys, keys, "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated = table.join(hot_keys, keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_dimension(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a dimension table (days, cities or districts) that does not grow with the number of listings.

    Its files are nearly always small enough to broadcast without running a job to measure it.
    Otherwise, this falls back to :func:`lookup_join`.
    """
    if estimate_size_bytes(table) * _COMPRESSION_RATIO <= _get_broadcast_limit(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup_join(rows, table, keys, how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def left_join_all(
    keys: Sequence[str], base_df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Left-join metric DataFrames in a single shuffle. Each must have one row per key, apart from exact duplicates."""
    unioned = union_by_name(base_df.withColumn("_is_wanted", F.lit(True)), *other_dfs)
    aggregates = [
        F.expr(f"max({name}) AS {name}") for name in unioned.columns if name not in keys
    ]
    return (
        unioned.groupBy(*keys).agg(*aggregates).filter("_is_wanted").drop("_is_wanted")
    )


@contextmanager
def _runtime_filter(spark: SparkSession, keys: int) -> Iterator[None]:
    """Temporarily configure Spark to inject one Bloom filter, sized for ``keys`` items, before a shuffle join."""
    keys = max(1, keys)
    num_bits = min(
        max(64, FILTER_BITS_PER_KEY * keys),
        8 * int(spark.conf.get(FILTER_BYTES_CONF, str(DEFAULT_FILTER_BYTES))),
    )
    bloom_settings = {
        "enabled": "true",
        "expectedNumItems": keys,
        "maxNumItems": keys,
        "numBits": num_bits,
        "maxNumBits": num_bits,
        "creationSideThreshold": (1 << 63) - 1,
        "applicationSideScanSizeThreshold": 0,
    }
    settings = {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": value
        for name, value in bloom_settings.items()
    }
    settings |= {
        "spark.sql.optimizer.runtimeFilter.number.threshold": 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with _runtime_filter_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def _is_hashable_type(data_type: DataType) -> bool:
    """Return whether Spark can hash the type. Maps and variants are unsupported at any nesting depth."""
    if isinstance(data_type, StructType):
        return all(_is_hashable_type(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable_type(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that would fill more than half an average shuffle partition (at most two per partition)."""
    num_slots = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observation = Observation()
    key_counts = rows.groupBy(keys).agg(F.count("*").alias("_rows"))
    key_counts = materialize(
        key_counts.observe(observation, F.sum("_rows").alias("rows"))
    )
    num_tasks = F.ceil(
        F.col("_rows") / (observation.get["rows"] or 1) * num_slots
    ).alias("_tasks")
    return key_counts.select(*keys, num_tasks).filter("_tasks > 1")
