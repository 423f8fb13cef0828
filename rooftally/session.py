"""SparkSession setup for the CLI and tests. The library itself works with any session."""

import sys

from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily job generates more classes than the default codegen cache holds, and does not need
    # an isolated class loader to compile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Most aggregations here have about one group per row, so a two-level hash map only adds generated code.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

# Per-listing streaming state exceeds the executor heap, so clusters keep it on disk in RocksDB.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:InitialRAMPercentage=12"
if sys.platform == "linux":
    # Hadoop spawns a chmod process for each local file it writes.
    _LOCAL_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"
    # Huge pages greatly reduce page faults as the heap grows.
    _LOCAL_JVM_OPTIONS += " -XX:+UseTransparentHugePages"

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
    # Split small files finely enough to use every core, and use small memory pages for small tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "4m",
    # Listing a local directory on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Avoid writing a .crc checksum file next to each local file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, otherwise on the spark-submit master."""
    conf = dict(_BASE_SETTINGS)
    if local_cores:
        conf |= _LOCAL_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    else:
        conf |= CLUSTER_SETTINGS
    conf |= settings or {}
    return SparkSession.builder.appName("rooftally").config(map=conf).getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and wide rows reach Spark's 64 MB default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
