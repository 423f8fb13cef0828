"""Checkpointing for long-running steps, so that a new application can resume an interrupted run."""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.sources.files import list_child_names, is_file


def compute_tables_version(*tables: DataFrame) -> str:
    """Return a version hash that changes when a non-empty file in these tables is added, removed or rewritten.

    The hash is derived from file paths, sizes and modification times. No data columns are read.
    """

    def hash_file_metadata(table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        return table.select(
            F.xxhash64(
                metadata["file_path"],
                metadata["file_size"],
                metadata["file_modification_time"],
            )
        )

    file_hashes = reduce(
        DataFrame.unionByName,
        [hash_file_metadata(table).toDF("file") for table in tables],
    ).distinct()
    return file_hashes.agg(
        F.expr("format_string('%016x', zeroifnull(bit_xor(file)))")
    ).first()[0]


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``checkpoint_dir``, or write ``compute()`` there and read it back.

    Each attempt writes to a new subdirectory, which is valid only once Spark adds the ``_SUCCESS`` marker.
    Nothing is renamed or deleted; partial output from an interrupted attempt is ignored.
    """
    for name in list_child_names(spark, checkpoint_dir):
        if is_file(spark, f"{checkpoint_dir}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{checkpoint_dir}/{name}")
    attempt_dir = f"{checkpoint_dir}/attempt-{uuid.uuid4().hex}"
    compute().write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(attempt_dir)
    return spark.read.parquet(attempt_dir)
