"""Tests for batch jobs on a persistent warehouse: interruptions, restarts, reruns and late-arriving data."""

import pytest
from rooftally.cli import main
from rooftally.days import Day
from rooftally.plans import state
from rooftally.queries import statistics
from tests.support.jobs import write_day_captures, get_modified_dates
from tests.support.tables import (
    assert_same_rows,
    day,
    get_file_mtimes,
    make_df,
    make_listing,
    make_rerun_row,
    runs,
    run_duckdb_query,
    values,
    write_tables,
)

STATS_SHEET_ROW = runs(0)[0] | {
    "total_count": 9,
    "avg_unit_price": "60000.00",
    "district_prices": [{"district": "north", "avg_unit_price": "61000.00"}],
}


@pytest.fixture
def captured(tmp_path) -> str:
    """Input directory with stored listings for day 1 and raw page captures for days 2 and 3."""
    stored_rows = [make_listing(1, 1, "800"), make_listing(1, 2, "300")]
    input_dir = write_tables(
        tmp_path / "data",
        listings=stored_rows,
        runs=runs(1),
        stats_sheets=[STATS_SHEET_ROW],
    )
    write_day_captures(input_dir, 2, {1: "799", 3: "400", 4: "面议", "advert": "1"})
    write_day_captures(input_dir, 3, {1: "799", 3: "440"})
    return input_dir


@pytest.fixture
def rerun(tmp_path) -> str:
    """Input directory where day 2 has a price cut in the original run but not in the rerun."""
    rows = [
        make_listing(day_number, 1, price)
        for day_number, price in enumerate(["100", "90", "100", "95"], start=1)
    ]
    rerun_rows = [
        make_rerun_row(2, 1, "100"),
        make_rerun_row(2, 8, "50", hour=11),
        make_rerun_row(2, 9, " nan "),
    ]
    counters = [runs(2)[0] | {"site_viewings": 77}]
    return write_tables(
        tmp_path / "data",
        listings=rows,
        runs=runs(1, 2, 3, 4),
        rerun_rows=rerun_rows,
        market_counters=counters,
    )


def test_cli_propagates_rerun_to_history(spark, rerun, warehouse, capsys):
    for command in ("backfill", "rerun", "daily"):
        main([command, "--data", rerun, "--warehouse", warehouse.root])
    assert (
        capsys.readouterr().out
        == "loaded 4 city-days\nrestated 2 city-days\nfinished 0 city-days\n"
    )
    assert values(
        warehouse.history.read(), "snapshot_date", "avg_unit_price", "drop_count"
    ) == [
        (day(1), 20000, None),
        (day(2), 20000, 0),
        (day(3), 20000, 0),
        (day(4), 19000, 1),
    ]


def test_history_merge_is_idempotent(spark, awkward_dir, warehouse):
    statistics.stats_history(spark, awkward_dir, warehouse.root)
    second_run_df = statistics.stats_history(spark, awkward_dir, warehouse.root)
    assert_same_rows(second_run_df, run_duckdb_query(awkward_dir, "stats_history"))


def test_incremental_load_does_not_rewrite_earlier_closed_versions(spark, warehouse):
    prices = {1: "100", 2: "90", 4: "90", 5: "80"}
    listings_df = make_df(
        spark,
        "listings",
        [make_listing(day_number, 1, price) for day_number, price in prices.items()],
    )
    versions = state.create_price_versions(warehouse)
    versions.load(
        listings_df, {Day("aa", day(day_number)) for day_number in range(1, 5)}
    )
    mtimes_before = get_file_mtimes(warehouse.root)
    versions.load(
        listings_df, {Day("aa", day(day_number)) for day_number in range(1, 6)}
    )

    assert get_modified_dates(mtimes_before, warehouse.root) == {
        "closed_price_versions": {str(day(5))}
    }
    assert spark.read.parquet(warehouse.path("latest_price_versions")).count() == 1
    end_reasons = values(versions.read(), "version_no", "end_reason")
    assert end_reasons == [(1, "repriced"), (2, "removed"), (3, "repriced"), (4, None)]
