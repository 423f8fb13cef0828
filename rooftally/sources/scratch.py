"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import threading
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from rooftally.sources.files import delete_on_exit

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    If that is unset, fall back to a new directory under ``spark.sql.warehouse.dir`` that is deleted
    on exit. On a cluster, the warehouse directory must then be on a non-local file system.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or urlsplit(configured_dir).path.rstrip("/") + "/" not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
            if (
                urlsplit(warehouse_dir).scheme in ("", "file")
                and sc.master.partition("[")[0] != "local"
            ):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            # Spark creates a randomly named subdirectory under the given path.
            sc.setCheckpointDir(f"{warehouse_dir}/_scratch")
            delete_on_exit(spark, sc.getCheckpointDir())
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to reuse it without recomputation or to truncate its lineage in a loop."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
