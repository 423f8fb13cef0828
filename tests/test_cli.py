"""CLI tests against a fresh deployment with no historical data."""

import pytest

from rooftally.cli import main
from rooftally.queries import get_all_queries
from tests.support import site
from tests.support.tables import add_input_file, day, values


@pytest.fixture
def folders(tmp_path, warehouse) -> list[str]:
    data_dir = tmp_path / "data"
    for table, rows in site.make_day_captures(1, {1: "100", 2: "面议"}).items():
        add_input_file(data_dir, table, rows)
    for table in ("runs", "stats_sheets"):
        (data_dir / f"{table}.parquet").mkdir()
    return ["--data", str(data_dir), "--warehouse", warehouse.root]


def test_daily_reprocesses_completed_date_on_new_captures_or_redo(
    folders, warehouse, capsys
):
    def run_daily(*options) -> int:
        main(["daily", *folders, *map(str, options)])
        return int(capsys.readouterr().out.split()[1])

    assert [
        run_daily("--through", day(0)),
        run_daily("--date", day(2)),
        run_daily("--date", day(1)),
    ] == [0, 0, 1]
    assert values(warehouse.history.read(), "total_count") == [(1,)]
    add_input_file(
        folders[1],
        "listing_pages",
        [site.make_capture(1, "/ershoufang/2.html", site.detail_html(), attempt=2)],
    )
    assert [run_daily(), run_daily(), run_daily("--redo", day(1))] == [1, 0, 1]
    assert values(warehouse.history.read(), "total_count") == [(2,)]


def test_stream_and_query_commands_share_warehouse(spark, folders, tmp_path):
    main(["stream", "capture_health", *folders])
    main(
        ["query", "stream_capture_health", *folders, "--save", str(tmp_path / "result")]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "result")), "captures", "rejected"
    ) == [(2, 1)]


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_queries())
