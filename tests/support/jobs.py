"""Helpers for inspecting query plans, counting Spark jobs and injecting write failures."""

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rooftally.sources import files
from tests.support import site
from tests.support.tables import add_input_file, get_file_mtimes


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without going through stdout, which is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_keys(df_or_plan: DataFrame | str) -> list[str]:
    return re.findall(
        r"Arguments: hashpartitioning\((.*)\)",
        df_or_plan if isinstance(df_or_plan, str) else get_formatted_plan(df_or_plan),
    )


def get_shuffled_columns(df_or_plan: DataFrame | str) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"\d\) Exchange\nInput \[\d+\]: (.*)",
        df_or_plan if isinstance(df_or_plan, str) else get_formatted_plan(df_or_plan),
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def dying_at_write(number: int) -> Iterator[None]:
    """Allow the first ``number`` table or commit record writes, then raise ``ConnectionError`` on all later ones."""
    write_counter = count()

    def inject_failure(write):
        def wrapper(*args, **kwargs):
            if next(write_counter) >= number:
                raise ConnectionError
            return write(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name in [
            (DataFrameWriter, "save"),
            (DataFrameWriter, "saveAsTable"),
            (files, "create_text"),
        ]:
            patch.setattr(target, name, inject_failure(getattr(target, name)))
        yield


def crash_at_each_write(job: Callable[[], object]) -> Iterator[int]:
    """Rerun ``job`` until it succeeds, failing one write later each time and yielding the failed write's index."""
    for write_index in count():
        try:
            with dying_at_write(write_index):
                job()
        except ConnectionError:
            yield write_index
        else:
            return


def write_day_captures(input_dir: str, day_number: int, prices: dict[int, str]) -> None:
    for table, rows in site.make_day_captures(day_number, prices).items():
        add_input_file(input_dir, table, rows)


def corrupt_input_files(input_dir: str, table_glob: str = "*_pages") -> None:
    """Zero-fill the files of matching input tables, preserving size and mtime so that only a read detects it."""
    for path in Path(input_dir).glob(f"{table_glob}.parquet/*"):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_modified_dates(previous_mtimes: dict, root: str) -> dict[str, set[str]]:
    """Return, for each date-partitioned table, the dates whose files changed since ``previous_mtimes``."""
    modified_dates = defaultdict(set)
    for path, _ in previous_mtimes.items() ^ get_file_mtimes(root).items():
        if path.parents[1].name.startswith("snapshot_date="):
            modified_dates[path.relative_to(root).parts[0]].add(
                path.parents[1].name.partition("=")[2]
            )
    return modified_dates
