"""Run independent Spark actions concurrently so that small writes do not block each other."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENCY = 8
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently, wait for all of them, then return their results or raise the first error."""
    with parallel_small_writes(spark), ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def parallel_small_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily prevent AQE from coalescing hundreds of small partitions into a single task."""
    should_override = spark.conf.get(_MIN_PARTITION_SIZE_CONF, None) is None
    if should_override:
        spark.conf.set(_MIN_PARTITION_SIZE_CONF, "4k")
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_MIN_PARTITION_SIZE_CONF)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit scan partitions to about one full listings file, so writes can sort without spilling."""
    previous = spark.conf.get(_MAX_PARTITION_BYTES_CONF, None)
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, "16m")
    try:
        yield
    finally:
        (
            spark.conf.unset(_MAX_PARTITION_BYTES_CONF)
            if previous is None
            else spark.conf.set(_MAX_PARTITION_BYTES_CONF, previous)
        )
