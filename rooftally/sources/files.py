"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Placeholder that Spark uses in a partition directory name for a null or empty value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_partition_dir_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the escaped ``column=value`` directory name that Spark uses for a partition."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def partition_value(name: str) -> str:
    """Parse the value from a partition directory name. The default partition maps to an empty string."""
    value = name.partition("=")[2]
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application just created for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination exists or the rename fails."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False, changing nothing, if the path already exists."""
    (fs, hadoop_path), temp_path = (
        _resolve_hadoop_path(spark, path),
        f"{path.rpartition('/')[0]}/.{uuid4().hex}",
    )
    _, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_hadoop_path, hadoop_path):
        return True
    fs.delete(temp_hadoop_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"cannot create {path}")
    return False


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
