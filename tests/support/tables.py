"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rooftally import schemas
from rooftally.queries import load_duckdb_sql

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.PRICE_TYPE: pa.decimal128(12, 2),
    schemas.AREA_TYPE: pa.decimal128(10, 2),
    schemas.STATS_SHEETS["district_prices"]: pa.list_(
        pa.struct({"district": pa.string(), "avg_unit_price": pa.string()})
    ),
}


def day(day_number: int) -> date:
    """Return the date for a test day number. Day 1 is a Monday."""
    return date(2024, 2, 11) + timedelta(days=day_number)


def make_timestamp(day_number: int, minutes: float = 0) -> datetime:
    return datetime(2024, 2, 11, tzinfo=timezone.utc) + timedelta(
        days=day_number, minutes=minutes
    )


def make_listing(
    day_number: int, listing_id: int, price="100", area="50", city="aa", **overrides
) -> dict:
    return {
        "city": city,
        "snapshot_date": day(day_number),
        "listing_id": listing_id,
        "url": f"https://{city}.homes.example/ershoufang/{listing_id}.html",
        "district": "north",
        "subarea": "quay",
        "community": "elms",
        "layout": "2室1厅",
        "total_price": Decimal(price),
        "gross_area": Decimal(area),
        "water_tariff": "民水",
        "power_tariff": "民电",
    } | overrides


def make_rerun_row(
    day_number: int, listing_id: int, price: str, hour: int = 12, **overrides
) -> dict:
    rerun_fields = {
        "total_price": price,
        "gross_area": "50",
        "rerun_at": make_timestamp(day_number, hour * 60),
    }
    return make_listing(day_number, listing_id) | rerun_fields | overrides


def runs(*day_numbers: int, city: str = "aa") -> list[dict]:
    return [
        {"city": city, "snapshot_date": day(n), "finished_at": make_timestamp(n)}
        for n in day_numbers
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in schemas.INPUT_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def add_input_file(data_dir: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table atomically, since a streaming query may be reading the directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in schemas.INPUT_SCHEMAS:
        add_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, name: str) -> list[dict]:
    """Run the named query's SQL in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(load_duckdb_sql(name)).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))), key=repr
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return each file's modification time, for checking whether a job modified it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        data if isinstance(data, list) else collect_rows(data)
        for data in (actual, expected)
    )

    def get_non_float_key(row: dict) -> tuple:
        return tuple(
            (name, tuple(value) if isinstance(value, list) else value)
            for name, value in sorted(row.items())
            if not isinstance(value, float)
        )

    actual_counts = Counter(map(get_non_float_key, actual))
    expected_counts = Counter(map(get_non_float_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        examples = [dict(min(rows, key=repr, default=())) for rows in (extra, missing)]
        pytest.fail(
            f"{len(extra)} unexpected, such as {examples[0]}\n{len(missing)} missing, such as {examples[1]}"
        )
    expected_by_key = {get_non_float_key(row): row for row in expected}
    for row in actual:
        for name, value in row.items():
            if isinstance(value, float):
                assert value == pytest.approx(
                    expected_by_key[get_non_float_key(row)][name], rel=1e-8
                ), row


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
