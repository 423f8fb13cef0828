"""Helpers for collections of city-days, the keys that determine what a job reads and overwrites.

Their size is bounded by the calendar, regardless of the number of listings. Collecting them on the
driver allows filtering on literals, so Spark can skip the files of all other days.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from itertools import product, starmap
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.text import literal
from rooftally.schemas import DAY_KEYS, Schema, to_ddl

T = TypeVar("T")

_EPOCH = date(1970, 1, 1)


class Day(NamedTuple):
    """The (city, date) key that identifies a single run."""

    city: str
    date: date

    @property
    def before(self) -> "Day":
        return Day(self.city, self.date - timedelta(days=1))

    @property
    def after(self) -> "Day":
        return Day(self.city, self.date + timedelta(days=1))


def collect_days(df: DataFrame) -> set[Day]:
    """Collect the distinct days in a DataFrame."""
    return {Day(*row) for row in df.select(*DAY_KEYS).distinct().collect()}


def count_rows_by_day(df: DataFrame) -> dict[Day, int]:
    """Return the row count for each day in a DataFrame."""
    return {
        Day(city, snapshot_date): count
        for city, snapshot_date, count in df.groupBy(DAY_KEYS).count().collect()
    }


def by_day(df: DataFrame, record_factory: Callable[..., T]) -> dict[Day, T]:
    """Collect a DataFrame with one row per day into a mapping from day to a record of the non-key columns."""
    rows = [row.asDict() for row in df.collect()]
    return {Day(*map(row.pop, DAY_KEYS)): record_factory(**row) for row in rows}


def records_to_df(
    spark: SparkSession, records: Mapping[Day, tuple], schema: Schema
) -> DataFrame:
    """Build a DataFrame from a non-empty mapping of records. This is the inverse of :func:`by_day`."""
    rows = [dict(zip(schema, (*day, *record))) for day, record in records.items()]
    return spark.createDataFrame(pa.Table.from_pylist(rows), to_ddl(schema))


def get_latest_days(days: Iterable[Day]) -> set[Day]:
    """Return the latest day for each city."""
    return set({day.city: day for day in sorted(days)}.values())


def days_to_df(spark: SparkSession, days: Iterable[Day]) -> DataFrame:
    """Convert days to a DataFrame with ``city`` and ``snapshot_date`` columns."""
    days = sorted(days)
    cities = pa.array([day.city for day in days], pa.string())
    dates = pa.array([day.date for day in days], pa.date32())
    return spark.createDataFrame(pa.table([cities, dates], names=DAY_KEYS))


def build_day_filter(days: Iterable[Day]) -> Column:
    """Build a predicate that matches the given days, using at most three set lookups per row.

    The IN lists on city and date enable Parquet row group skipping. Their cross product is then narrowed
    to the exact days with either an inclusion or an exclusion list, whichever is shorter.
    """
    days = set(days)
    if not days:
        return F.lit(False)
    cities = sorted({day.city for day in days})
    dates = sorted({day.date for day in days})
    predicates = [
        _in_list_sql("city", map(literal, cities)),
        _in_list_sql(
            "snapshot_date", (f"DATE'{snapshot_date}'" for snapshot_date in dates)
        ),
    ]
    if excluded_days := set(starmap(Day, product(cities, dates))) - days:
        listed_days = min(days, excluded_days, key=len)
        keys = (
            literal(f"{(day.date - _EPOCH).days}/{day.city}")
            for day in sorted(listed_days)
        )
        is_listed = _in_list_sql(
            "concat(string(unix_date(snapshot_date)), '/', city)", keys
        )
        predicates.append(is_listed if listed_days is days else f"NOT {is_listed}")
    return F.expr(" AND ".join(predicates))


def _in_list_sql(expr: str, literals: Iterable[str]) -> str:
    return f"{expr} IN ({', '.join(literals)})"
