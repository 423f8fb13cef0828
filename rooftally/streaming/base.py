"""Base classes for the streaming jobs.

Rows can arrive days late and must not be dropped, so state cannot be evicted with a watermark.
Per-day state is therefore kept in warehouse tables, where inactive days add no processing cost.
Per-listing state lives in Spark's state store, where a micro-batch looks up only its own listings.

Spark replays a micro-batch if a job stops while processing it. Every job is idempotent under
replay, so results do not depend on arrival order, batch boundaries or restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Set
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rooftally.days import Day, build_day_filter
from rooftally.parallel import run_concurrently
from rooftally.schemas import Schema
from rooftally.sources.inputs import Inputs
from rooftally.sources.tables import DayPartitionedTable
from rooftally.sources.warehouse import Warehouse
from rooftally.streaming.log import DayLog


class StreamJob(ABC):
    """Streams one input table and stores its result and checkpoint in the warehouse."""

    name: ClassVar[str]
    source: ClassVar[str]
    source_columns: ClassVar[list[str]] = ["*"]

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self.inputs = inputs
        self.warehouse = warehouse
        self.logs: list[DayLog] = []

    def follow(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream that feeds :meth:`process`. Aggregations emit only the groups a batch updated."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process a micro-batch, which may contain duplicates of earlier rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, at an interval such as "1 minute" or until available data is processed."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.follow(
                self.inputs.stream(self.source, files_per_batch).select(
                    self.source_columns
                )
            )
            .writeStream.foreachBatch(lambda batch_df, _: self.process(batch_df))
            .outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available data, compact the logs and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        self.compact()
        return self.result()

    def compact(self) -> None:
        """Compact all pending deltas so that external readers see the complete result in the output files."""
        for log in self.logs:
            log.compact()


class OutputSpec(NamedTuple):
    """An output table and the function that derives its rows from whole days of a log."""

    table: DayPartitionedTable
    derive: Callable[[DataFrame], DataFrame]


class DayLogJob(StreamJob):
    """A job whose result for a city-day depends only on that day's rows.

    Each batch appends records to a log without reading earlier ones. A day's output is rewritten
    when the log compacts that day; until then, its deltas are merged on read.
    """

    log_schema: ClassVar[Schema]
    result_schema: ClassVar[Schema]

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        super().__init__(inputs, warehouse)
        self.log = DayLog(
            warehouse, self.name, self.log_schema, self.fold, self._publish
        )
        self.logs.append(self.log)
        self.outputs = {
            self.name: OutputSpec(
                warehouse.by_day(self.name, self.result_schema), self.derive
            )
        }

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Extract the records to log from a micro-batch."""

    def fold(self, log_df: DataFrame) -> DataFrame:
        """Drop duplicate and superseded log records."""
        return log_df.distinct()

    @abstractmethod
    def derive(self, merged_df: DataFrame) -> DataFrame:
        """Compute the result from whole days of log records, as merged by :meth:`fold`."""

    def process(self, batch_df: DataFrame) -> None:
        self.log.add(self.facts(batch_df))

    def result(self) -> DataFrame:
        return self.current(self.name)

    def current(self, output_name: str) -> DataFrame:
        """Read an output table as of the latest batch, merging in any pending deltas."""
        (table, derive), pending_days = (
            self.outputs[output_name],
            self.log.pending_days(),
        )
        if not pending_days:
            return table.read()
        recomputed_df = derive(self.fold(self.log.table.read(pending_days)))
        return (
            table.read()
            .filter(~build_day_filter(pending_days))
            .union(recomputed_df.select(*table.schema))
        )

    def _publish(self, merged_df: DataFrame, days: Set[Day]) -> None:
        write_tasks = [
            partial(table.replace, derive(merged_df), days)
            for table, derive in self.outputs.values()
        ]
        run_concurrently(self.warehouse.spark, *write_tasks)
