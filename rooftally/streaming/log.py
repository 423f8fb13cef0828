"""A day-partitioned log whose amortized ingestion cost is proportional to the batch size."""

from collections.abc import Callable, Set
from typing import NamedTuple

from pyspark.sql import DataFrame

from rooftally import schemas
from rooftally.days import (
    Day,
    by_day,
    count_rows_by_day,
    build_day_filter,
    records_to_df,
)
from rooftally.schemas import Schema
from rooftally.sources.scratch import materialize
from rooftally.sources.warehouse import Warehouse

# A day's deltas are also compacted after this many consecutive batches with no rows for that day.
MAX_IDLE_BATCHES = 60


class _DayLogStats(NamedTuple):
    base_rows: int = 0
    delta_rows: int = 0
    last_batch: int = 0


class DayLog:
    """Stores each day as a compacted base plus one delta per batch.

    A day is compacted when its delta rows outnumber its base rows. Its row count has then doubled
    since the previous compaction, so write amplification stays a small constant regardless of the
    number of batches. A stats table with one row per day tracks these counts and is written last.

    ``fold`` drops a day's duplicate and superseded rows. Readers must apply it, or an operation that
    subsumes it, because a replayed batch is logged twice. ``publish`` is called with the rows and
    days of each compaction.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: Schema,
        fold: Callable[[DataFrame], DataFrame],
        publish: Callable[[DataFrame, Set[Day]], None] | None = None,
    ):
        self.table = warehouse.by_day(f"logs/{name}", schema)
        self._ledger = warehouse.by_city(
            f"ledgers/{name}",
            schemas.DAY_FIELDS | dict.fromkeys(_DayLogStats._fields, "bigint"),
        )
        self._fold = fold
        self._publish = publish

    def add(self, batch_df: DataFrame) -> None:
        """Append a batch to the log and compact any days that are due."""
        batch_df = materialize(batch_df.selectExpr(*self.table.schema))
        row_counts = count_rows_by_day(batch_df)
        if not row_counts:
            return
        stats_by_day = self._weights()
        batch_number = 1 + max(
            (stats.last_batch for stats in stats_by_day.values()), default=0
        )
        for day, row_count in row_counts.items():
            base_rows, delta_rows, _ = stats_by_day.get(day, _DayLogStats())
            stats_by_day[day] = _DayLogStats(
                base_rows, delta_rows + row_count, batch_number
            )
        days_to_compact = {
            day
            for day, (base_rows, delta_rows, last_batch) in stats_by_day.items()
            if delta_rows > base_rows
            or (delta_rows and batch_number - last_batch >= MAX_IDLE_BATCHES)
        }
        if days_to_append := row_counts.keys() - days_to_compact:
            self.table.append(batch_df.filter(build_day_filter(days_to_append)))
        compacted_stats = self._compact(
            {day: stats_by_day[day] for day in days_to_compact},
            batch_df.filter(build_day_filter(days_to_compact)),
        )
        self._record(
            {day: stats_by_day[day] for day in days_to_append} | compacted_stats
        )

    def compact(self) -> None:
        """Compact every day that has deltas, regardless of their size."""
        pending_stats = {
            day: stats for day, stats in self._weights().items() if stats.delta_rows
        }
        if pending_stats:
            self._record(self._compact(pending_stats, self.table.read([])))

    def pending_days(self) -> set[Day]:
        """Return the days that have uncompacted deltas."""
        return {day for day, stats in self._weights().items() if stats.delta_rows}

    def _compact(
        self, stats_by_day: dict[Day, _DayLogStats], incoming_df: DataFrame
    ) -> dict[Day, _DayLogStats]:
        if days := stats_by_day.keys():
            self.table.replace(
                self._fold(self.table.read(days).unionByName(incoming_df)), days
            )
            if self._publish:
                self._publish(self.table.read(days), days)
        return {
            day: _DayLogStats(base_rows + delta_rows, 0, last_batch)
            for day, (base_rows, delta_rows, last_batch) in stats_by_day.items()
        }

    def _weights(self) -> dict[Day, _DayLogStats]:
        return by_day(self._ledger.read(), _DayLogStats)

    def _record(self, stats_by_day: dict[Day, _DayLogStats]) -> None:
        self._ledger.replace(
            records_to_df(self._ledger.spark, stats_by_day, self._ledger.schema),
            stats_by_day,
        )
