"""Running aggregates over ordered groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A column aggregate and a function that merges two partial results, either of which may be null."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        column, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_xor(column: Column | str) -> RunningAggregate:
    """Define a running bitwise XOR, which is 0 for an empty window."""
    return RunningAggregate(
        column,
        F.bit_xor,
        lambda left, right: F.zeroifnull(left).bitwiseXOR(F.zeroifnull(right)),
    )


def running_min(column: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null for an empty window."""
    return RunningAggregate(column, F.min, F.least)


class GroupOrdering(NamedTuple):
    """A sort order within each group. Group keys must be non-null, and sort keys must be unique within a group."""

    group: Sequence[str]
    order: Sequence[Column | str]

    def within(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Compute the same aggregates as :meth:`before` with a single window, for groups known to fit in one task."""
        preceding_rows = (
            Window.partitionBy(*self.group)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_columns = {
            name: spec.combine(
                F.lit(None), spec.aggregate(spec.column).over(preceding_rows)
            )
            for name, spec in aggregates.items()
        }
        return df.withColumns(running_columns)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into blocks of similar size, numbered in ``block``. A large group spans many blocks."""
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned.withColumns(
                {"block": F.spark_partition_id(), "everything": F.lit(0)}
            )
        )

    def before(self, blocks: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the preceding rows of each group to the output of :meth:`in_blocks`."""
        group_keys = ["everything", *self.group]
        preceding_blocks = (
            Window.partitionBy(group_keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_rows = Window.partitionBy(*group_keys, "block").orderBy(*self.order)
        preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)

        block_totals = blocks.groupBy(*group_keys, "block").agg(
            *[
                spec.aggregate(spec.column).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        carry = F.struct(
            *[
                spec.aggregate(name).over(preceding_blocks).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        has_preceding_block = F.count("*").over(preceding_blocks) > 0
        # At most one group continues across each block boundary, so there are fewer carry rows than blocks.
        carries = block_totals.select(
            *group_keys, "block", F.when(has_preceding_block, carry).alias("carry")
        )
        carries = F.broadcast(carries.filter("carry IS NOT NULL"))
        running_columns = {
            name: spec.combine(
                F.col("carry")[name], spec.aggregate(spec.column).over(preceding_rows)
            )
            for name, spec in aggregates.items()
        }
        return (
            blocks.join(carries, [*group_keys, "block"], "left")
            .withColumns(running_columns)
            .drop("carry")
        )
