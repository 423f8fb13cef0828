"""Tests for versioned tables: atomic publishing, time travel and shuffle-free snapshot comparison."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rooftally import schemas
from rooftally.days import Day, count_rows_by_day, collect_days
from rooftally.operators.diff import compare_snapshots
from rooftally.plans import reports
from rooftally.sources import files, versioned
from rooftally.sources.inputs import Inputs
from rooftally.sources.versioned import (
    BUCKET_SETTING,
    CompactTable,
    HistoryTable,
    SnapshotTable,
    VersionedTable,
)
from rooftally.sources.warehouse import Warehouse
from tests.support.jobs import get_shuffle_keys
from tests.support.tables import (
    assert_same_rows,
    day,
    get_file_mtimes,
    make_df,
    make_listing,
    make_rerun_row,
    runs,
    settings,
    values,
    write_tables,
)

FIRST = Day("aa", day(1))
SECOND = Day("aa", day(2))


@pytest.fixture(params=[VersionedTable, CompactTable, HistoryTable, SnapshotTable])
def table(request, warehouse):
    return warehouse.versioned("rows", schemas.LISTINGS, request.param)


def store(table, rows: list[dict], *empty_days: Day):
    rows = make_df(table.spark, "listings", rows).selectExpr("*", "'test' AS source")
    table.replace(rows, dict.fromkeys(empty_days, 0) | count_rows_by_day(rows))
    return rows.select(*table.schema)


def test_replace_overwrites_whole_days_with_snapshot_isolation(table):
    cities = ("aa", "", "007", "a/b", "a=b c", "..", "*", "it's", "50%", "${x}", "城")
    original_df = store(
        table,
        [
            make_listing(day_number, 1, city=city)
            for day_number in (1, 2)
            for city in cities
        ],
    )
    pinned_df = table.read()
    mtimes_before = get_file_mtimes(table.path)
    store(table, [make_listing(1, 9)], SECOND)

    assert values(table.read({FIRST, SECOND}), *schemas.LISTING_DAY_KEYS) == [
        ("aa", day(1), 9)
    ]
    assert table.read().count() == 2 * len(cities) - 1 and table.days() == collect_days(
        original_df
    )
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()
    assert_same_rows(pinned_df, original_df)
    if isinstance(table, SnapshotTable):
        assert_same_rows(table.read_by_bucket(table.days()), table.read())


def test_uncommitted_writes_are_visible_only_to_their_draft(warehouse):
    with pytest.raises(ConnectionError), warehouse.publishing("lost") as draft:
        store(draft.snapshots, [make_listing(1, 1)])
        assert (
            draft.snapshots.read().count() == 1 and warehouse.snapshots.read().isEmpty()
        )
        raise ConnectionError
    assert (
        warehouse.log.history() == []
        and len(warehouse.snapshots.unused_folders([])) == 1
    )

    store(warehouse.snapshots, [make_listing(1, 2)])
    store(warehouse.snapshots, [make_listing(1, 3)])
    assert [version.number for version in warehouse.log.history()] == [0, 1]
    assert values(warehouse.at({"aa": 0}).snapshots.read(), "listing_id") == [(2,)]
    with pytest.raises(PermissionError):
        store(warehouse.at({"aa": 0}).snapshots, [make_listing(1, 4)])
    with pytest.raises(LookupError):
        warehouse.at({"aa": 2})


def test_seed_rows_are_written_only_for_new_cities(spark, warehouse):
    table = warehouse.versioned("rows", schemas.LISTINGS, HistoryTable)
    empty_df = make_df(spark, "listings", [])
    table.replace(
        empty_df,
        [SECOND],
        start=make_df(spark, "listings", [make_listing(1, 9), make_listing(2, 8)]),
    )
    table.replace(
        empty_df,
        [],
        start=make_df(
            spark, "listings", [make_listing(1, 1), make_listing(1, 2, city="bb")]
        ),
    )
    assert values(table.read(), "city", "listing_id") == [("aa", 9), ("bb", 2)]


def test_history_is_compacted_only_when_file_limit_is_exceeded(warehouse, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_CITY", 3)
    table = warehouse.versioned("rows", schemas.LISTINGS, HistoryTable)
    row_counts = []
    for day_number in range(5):
        mtimes_before = get_file_mtimes(table.path)
        store(table, [make_listing(day_number, day_number)])
        (new_file,) = [
            path
            for path in get_file_mtimes(table.path).keys() - mtimes_before.keys()
            if path.suffix == ".parquet"
        ]
        row_counts.append(pq.read_metadata(new_file).num_rows)
    assert row_counts == [1, 1, 1, 4, 1] and len(table.read().inputFiles()) == 2
    assert values(table.read(), "listing_id") == [
        (day_number,) for day_number in range(5)
    ]


def make_market_listings(day_number: int, homes: int = 200) -> list[dict]:
    return [
        make_listing(
            day_number, n + day_number, str(100 + n * day_number % 3), city=city
        )
        for n in range(homes)
        for city in ("aa", "bb")
    ]


def test_stored_snapshots_are_compared_without_a_shuffle(spark, warehouse):
    with settings(spark, {BUCKET_SETTING: "60"}):
        listings_df = store(warehouse.snapshots, make_market_listings(1)).union(
            store(warehouse.snapshots, make_market_listings(2, homes=90))
        )
    for path in Path(warehouse.snapshots.path).rglob("*.parquet"):
        ids = pq.ParquetFile(path).read()["listing_id"].to_pylist()
        assert ids == sorted(ids)
    assert (
        len(
            warehouse.snapshots.read({FIRST})
            .selectExpr("input_file_name()")
            .distinct()
            .collect()
        )
        == 4
    )

    days = {SECOND, Day("bb", day(2))}
    changes_df = reports.compare_stored_snapshots(warehouse, days, "unit_price")
    counts_df = (
        warehouse.today_and_yesterday(day(2)).groupBy(schemas.LISTING_KEYS).count()
    )
    assert (
        get_shuffle_keys(changes_df) == get_shuffle_keys(counts_df) == []
        and changes_df.rdd.getNumPartitions() == 4
    )
    assert_same_rows(
        changes_df,
        compare_snapshots(
            listings_df,
            reports.build_day_pairs(spark, days, collect_days(listings_df)),
            "unit_price",
        ),
    )


def test_snapshot_comparison_is_correct_when_bucket_count_grows(spark, warehouse):
    with settings(spark, {BUCKET_SETTING: "60"}):
        listings_df = store(
            warehouse.snapshots, make_market_listings(1, homes=90)
        ).union(store(warehouse.snapshots, make_market_listings(2)))
    changes_df = reports.compare_stored_snapshots(warehouse, {SECOND})
    assert len(get_shuffle_keys(changes_df)) == 1
    assert_same_rows(
        changes_df,
        compare_snapshots(
            listings_df,
            reports.build_day_pairs(spark, {SECOND}, collect_days(listings_df)),
        ),
    )


@pytest.fixture
def rerun_inputs(spark, tmp_path) -> Inputs:
    """Inputs where one rerun changes the day 2 price from 90 to 80 and another adds day 4."""
    input_dir = write_tables(
        tmp_path / "data",
        listings=[
            make_listing(1, 1, "100"),
            make_listing(2, 1, "90"),
            make_listing(3, 1, "90"),
        ],
        runs=runs(1, 2, 3),
        districts=[
            run | {"position": 1, "slug": "n", "district": "north"}
            for run in runs(1, 2, 3, 4)
        ],
        market_counters=[runs(2)[0] | {"site_viewings": 77}],
        stats_sheets=[runs(0)[0] | {"total_count": 9}],
        rerun_rows=[make_rerun_row(2, 1, "80"), make_rerun_row(4, 1, "70")],
    )
    return Inputs(spark, input_dir)


def read_with_new_reader(warehouse: Warehouse) -> tuple:
    reader = Warehouse(warehouse.spark, warehouse.root)
    return (
        values(reader.snapshots.read(), "snapshot_date", "total_price"),
        values(
            reader.history.read(),
            "snapshot_date",
            "avg_unit_price",
            "rise_count",
            "site_viewings",
        ),
        values(reader.district_history.read(), "snapshot_date", "avg_unit_price"),
    )
