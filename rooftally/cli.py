"""Command-line interface: ``python -m rooftally``, or ``spark-submit rooftally/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from rooftally.days import collect_days
from rooftally.plans.audit import audit, reopen_faulty_days
from rooftally.plans.backfill import backfill
from rooftally.plans.daily import DailyJob
from rooftally.plans.locations import (
    address_days,
    load_with_new_replies,
    located_listings,
)
from rooftally.plans.publishing import Publisher, changes_between, restore
from rooftally.plans.reruns import apply_reruns
from rooftally.queries import get_all_queries
from rooftally.session import build_session
from rooftally.sources.inputs import Inputs
from rooftally.sources.warehouse import Warehouse
from rooftally.streaming.pages import CaptureHealth, DetailIngest, FetchLag
from rooftally.streaming.snapshots import DailyReports, DistrictPrices, PriceAlerts

STREAM_JOBS = {
    job.name: job
    for job in (
        DailyReports,
        DetailIngest,
        CaptureHealth,
        DistrictPrices,
        PriceAlerts,
        FetchLag,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    arguments.run(arguments)


def _cmd_list(arguments: argparse.Namespace) -> None:
    """List the available queries."""
    lines = [
        f"{name:28}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in get_all_queries().items()
    ]
    print("\n".join(lines))


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run a query and show its first rows or save the full result."""
    query = get_all_queries()[arguments.name]
    query_kwargs = (
        {"out": arguments.warehouse}
        if "out" in inspect.signature(query).parameters
        else {}
    )
    _show_or_save(
        query(build_session(arguments.cores), arguments.data, **query_kwargs),
        arguments.save,
    )


def _cmd_daily(arguments: argparse.Namespace) -> None:
    """Process newly captured pages into snapshots, reports, trends and digests."""
    date_range = {"first": arguments.date, "last": arguments.date or arguments.through}
    job = DailyJob(
        *_open_storage(arguments),
        **date_range,
        locate=arguments.locate,
        deliver=arguments.deliver,
    )
    print(f"finished {len(job.run(arguments.redo))} city-days")


def _cmd_backfill(arguments: argparse.Namespace) -> None:
    """Backfill the warehouse with the stored snapshots and all their reports."""
    print(f"loaded {len(backfill(*_open_storage(arguments)))} city-days")


def _cmd_rerun(arguments: argparse.Namespace) -> None:
    """Overwrite days with their reruns and recompute the dependent reports."""
    print(f"restated {len(apply_reruns(*_open_storage(arguments)))} city-days")


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the stored snapshots with their metrics, then each rerun as a separate version."""
    inputs, warehouse = _open_storage(arguments)
    initial_version_count = len(warehouse.log.history())
    Publisher(inputs, warehouse).run()
    print(f"published {len(warehouse.log.history()) - initial_version_count} versions")


def _cmd_versions(arguments: argparse.Namespace) -> None:
    """List each city's versions, or the directories that the latest versions do not reference."""
    warehouse = Warehouse(build_session(arguments.cores), arguments.warehouse)
    versions = warehouse.log.history()
    latest = warehouse.log.current()
    lines = [
        f"{version.city}\t{version.number}\t{version.label}"
        for version in sorted(versions)
    ]
    if arguments.unused_by_last:
        retained_versions = [
            v
            for v in versions
            if v.number > latest[v.city].number - arguments.unused_by_last
        ]
        tables = [warehouse.snapshots, warehouse.history, warehouse.district_history]
        tables += [located_listings(warehouse), address_days(warehouse)]
        lines = [
            path for table in tables for path in table.unused_folders(retained_versions)
        ]
    print("".join(f"{line}\n" for line in lines), end="")


def _changes(arguments: argparse.Namespace) -> None:
    """Show or save the listing rows that differ between two versions of a city."""
    warehouse = Warehouse(build_session(arguments.cores), arguments.warehouse)
    from_versions, to_versions = (
        {arguments.city: number} for number in arguments.versions
    )
    _show_or_save(
        changes_between(warehouse, from_versions, to_versions), arguments.save
    )


def _cmd_restore(arguments: argparse.Namespace) -> None:
    """Republish an earlier version of a city. The next daily job recomputes the affected reports."""
    warehouse = Warehouse(build_session(arguments.cores), arguments.warehouse)
    restore(warehouse, {arguments.city: arguments.version})
    print(
        f"{arguments.city} is at version {warehouse.log.current()[arguments.city].number}"
    )


def _cmd_audit(arguments: argparse.Namespace) -> None:
    """Validate the stored reports against the snapshots. Fails on any discrepancy unless --reopen is set."""
    inputs, warehouse = _open_storage(arguments)
    faults_df = audit(inputs, warehouse, arguments.since, arguments.through)
    _show_or_save(faults_df, arguments.save)
    if arguments.reopen:
        print(f"reopened {len(reopen_faulty_days(warehouse, faults_df))} city-days")
    elif faulty_days := collect_days(faults_df):
        raise SystemExit(f"the reports of {len(faulty_days)} city-days have faults")


def _cmd_locate(arguments: argparse.Namespace) -> None:
    """Ingest late-arriving geocoder responses and rewrite the geocoded days whose coordinates change."""
    print(f"rewrote {len(load_with_new_replies(*_open_storage(arguments)))} city-days")


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that processes an input table's files as they arrive."""
    job = STREAM_JOBS[arguments.name](*_open_storage(arguments))
    if arguments.every:
        job.start(arguments.every, arguments.files_per_batch).awaitTermination()
    else:
        job.catch_up(arguments.files_per_batch)


def _show_or_save(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _open_storage(arguments: argparse.Namespace) -> tuple[Inputs, Warehouse]:
    spark = build_session(arguments.cores)
    return Inputs(spark, arguments.data), Warehouse(spark, arguments.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rooftally", description="Daily analytics for home listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help=_cmd_list.__doc__).set_defaults(run=_cmd_list)

    def add_command(
        name: str, handler, needs_warehouse: bool = True, needs_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if needs_data:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _cmd_query, needs_warehouse=False)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("--save", help="new folder for the result, as Parquet")

    daily_parser = add_command("daily", _cmd_daily)
    date_group = daily_parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date", type=date.fromisoformat, help="run this date alone"
    )
    date_group.add_argument(
        "--through",
        type=date.fromisoformat,
        metavar="DATE",
        help="leave out all later dates",
    )
    daily_parser.add_argument(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        default=[],
        metavar="DATE",
        help="dates to run again",
    )
    daily_parser.add_argument(
        "--locate", action="store_true", help="give the snapshots coordinates"
    )
    daily_parser.add_argument(
        "--deliver", action="store_true", help="end with each day's CSV sheets"
    )
    add_command("backfill", _cmd_backfill)
    add_command("rerun", _cmd_rerun)
    add_command("publish", _publish)
    add_command("locate", _cmd_locate)

    audit_parser = add_command("audit", _cmd_audit)
    for flag, default_date in (("--since", date.min), ("--through", date.max)):
        audit_parser.add_argument(
            flag, type=date.fromisoformat, default=default_date, metavar="DATE"
        )
    audit_parser.add_argument("--save", help="new folder for the faults, as Parquet")
    audit_parser.add_argument(
        "--reopen",
        action="store_true",
        help="have the next daily job redo the faulty days",
    )

    versions_parser = add_command("versions", _cmd_versions, needs_data=False)
    versions_parser.add_argument(
        "--unused-by-last",
        type=int,
        metavar="N",
        help="list what the last N versions do not read",
    )
    changes_parser = add_command("changes", _changes, needs_data=False)
    changes_parser.add_argument("city")
    changes_parser.add_argument("versions", type=int, nargs=2, metavar="version")
    changes_parser.add_argument("--save", help="new folder for the result, as Parquet")
    restore_parser = add_command("restore", _cmd_restore, needs_data=False)
    restore_parser.add_argument("city")
    restore_parser.add_argument("version", type=int)

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most new files to take at a time"
    )
    return parser
