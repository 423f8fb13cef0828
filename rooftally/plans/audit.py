"""Reconcile stored reports against the snapshots and flag inconsistent days for reprocessing.

Reports are plain files, so external programs can delete, duplicate or modify them. Progress markers
cannot detect this because they only record what the jobs have done.
"""

from collections.abc import Set
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.days import Day, collect_days, build_day_filter
from rooftally.operators import diff, stats
from rooftally.operators.reconciling import find_discrepancies
from rooftally.plans import reports
from rooftally.plans.progress import FINISHED, PARSED, Progress
from rooftally.schemas import LISTING_DAY_KEY
from rooftally.sources.inputs import Inputs
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import create_empty_df, cast_to_schema
from rooftally.sources.versioned import DATES_PER_BUCKET_SCAN
from rooftally.sources.warehouse import Warehouse

# listing_id is null for faults in the daily statistics.
FAULTS_SCHEMA = schemas.DAY_FIELDS | {
    "table_name": "string",
    "listing_id": "bigint",
    "fault": "string",
}


def audit(
    inputs: Inputs,
    warehouse: Warehouse,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return report faults (:data:`FAULTS_SCHEMA`) for the finished days in an inclusive date range.

    The warehouse is not modified. Dates are audited in small batches so that their snapshots can be
    compared bucket by bucket.
    """
    marked_finished = {
        day for day, stage in Progress(warehouse).stages.items() if stage == FINISHED
    }
    days = {
        day
        for day in marked_finished & warehouse.snapshots.days()
        if start_date <= day.date <= end_date
    }
    fault_dfs = [create_empty_df(warehouse.spark, FAULTS_SCHEMA)]
    for batch in reports.batch_days(days, DATES_PER_BUCKET_SCAN):
        listings, finished_days = reports.load_snapshots(inputs, warehouse, batch)
        fault_dfs.append(find_report_faults(warehouse, listings, batch, finished_days))
    return reduce(DataFrame.union, fault_dfs)


def find_report_faults(
    warehouse: Warehouse, listings: DataFrame, days: Set[Day], finished_days: Set[Day]
) -> DataFrame:
    """Return the faults (:data:`FAULTS_SCHEMA`) that ``reports.write_reports`` would fix given the same arguments.

    Checks every column of the four change tables and the eight metrics derived from snapshots.
    """

    def audit_batch(batch: Set[Day]) -> DataFrame:
        snapshots = listings.filter(
            build_day_filter(reports.get_required_days(batch, finished_days))
        )
        day_pairs, changes, size = reports.compute_collapsed_changes(
            snapshots, batch, finished_days
        )
        changed_rows = materialize(diff.fetch_changed_rows(snapshots, changes, size))
        expected = {
            name: cast_to_schema(diff.build_change_table(changed_rows, name), schema)
            for name, schema in schemas.CHANGE_TABLES.items()
        }
        actual = {name: table.read(batch) for name, table in warehouse.changes.items()}
        expected["stats"] = _add_null_listing_id(
            stats.compute_day_stats_from_collapsed(changes, day_pairs)
        )
        actual["stats"] = _add_null_listing_id(warehouse.stats.read(batch))
        return materialize(
            find_discrepancies(actual, expected, LISTING_DAY_KEY).select(*FAULTS_SCHEMA)
        )

    batches = reports.batch_days(days, reports.DATES_PER_PASS)
    return reduce(
        DataFrame.union,
        map(audit_batch, batches),
        create_empty_df(warehouse.spark, FAULTS_SCHEMA),
    )


def reopen_faulty_days(warehouse: Warehouse, faults: DataFrame) -> set[Day]:
    """Reset the days with faults so the next daily job rebuilds all their reports, and return those days."""
    days = collect_days(faults)
    progress = Progress(warehouse)
    progress.record({day: progress[day]._replace(stage=PARSED) for day in days})
    return days


def _add_null_listing_id(metrics: DataFrame) -> DataFrame:
    return cast_to_schema(metrics, schemas.DAILY_METRICS).withColumn(
        "listing_id", F.lit(None).cast("bigint")
    )
