"""Running totals, running maxima and exact medians for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.joins import lookup_join
from rooftally.sources.scratch import materialize

# Maximum number of rows in a group that a single task may sort to compute the median.
MEDIAN_ROWS_PER_TASK = 50_000

# Histogram buckets per natural log unit, giving each bucket a relative width of 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    """Add running sums within each group, ordered by ``block`` and then ``order``.

    Blocks are summed in parallel, and only a group's block totals are shuffled to a single partition.
    Each sum includes the current row and its ties. ``df`` is read twice, so materialize it first.
    """
    preceding_blocks = (
        Window.partitionBy(*group)
        .orderBy(*block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*group, *block)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *group,
            *block,
            *[F.sum(name).over(preceding_blocks).alias(name) for name in totals],
        )
    )
    block_window = Window.partitionBy(*group, *block).orderBy(*order)
    # The window reuses the join's partitioning, so the rows are shuffled only once.
    return df.join(offsets.hint("merge"), [*group, *block]).withColumns(
        {
            name: F.coalesce(name, F.lit(0)) + F.sum(value).over(block_window)
            for name, value in totals.items()
        }
    )


def add_preceding_max(
    df: DataFrame, group: Sequence[str], position: str, value: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` among the group's rows with a smaller ``position``, or null if none.

    ``position`` and ``value`` are SQL expressions, and ``position`` must be an integer that is unique within
    its group. Rows are processed in blocks of 65,536 positions, using the same approach as
    :func:`add_running_totals`. ``df`` is read twice.
    """

    def preceding_max(keys: list[str], order: str) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("_value").over(window)

    block = [*group, "_block"]
    with_blocks = df.selectExpr(
        "*",
        f"{position} AS _place",
        f"({position}) >> 16 AS _block",
        f"{value} AS _value",
    )
    block_maxima = with_blocks.groupBy(block).agg(F.max("_value").alias("_value"))
    preceding_maxima = block_maxima.select(
        *block, preceding_max(list(group), "_block").alias("_carry")
    )
    running_max = F.greatest("_carry", preceding_max(block, "_place")).alias(output_col)
    return with_blocks.join(preceding_maxima.hint("merge"), block).select(
        *df.columns, running_max
    )


def aggregate_with_median(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    *aggregates: Column,
    weight: str = "1",
    rows_per_task: int = MEDIAN_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact ``median`` of a decimal column per group, along with any other aggregates.

    Group sizes are counted first. Each small group is sorted in a single task. For large groups, a
    histogram finds a narrow range around the median and all values are clamped to it, which preserves
    the median and leaves only a few distinct values to sort.

    ``weight`` is each row's frequency weight. Keys and values must not be null. ``df`` is read
    several times, so materialize it first.
    """
    group = list(group)
    decimal_type = df.schema[value_col].dataType
    df = df.selectExpr(
        "*", f"{weight} AS _weight", f"{value_col} AS _low", f"{value_col} AS _high"
    )

    group_sizes = df.groupBy(group).agg(F.count("*").alias("_rows"))
    large_groups = materialize(
        group_sizes.filter(F.col("_rows") > rows_per_task).select(group)
    )
    if large_groups.isEmpty():
        aggregated = _find_median_range(df, group, *aggregates)
    else:
        large_group_rows = lookup_join(df, large_groups, group, "semi")
        bucket = F.expr(
            f"floor(asinh(double({value_col}) * {10**decimal_type.scale}) * {_BUCKETS_PER_LOG_UNIT})"
        )
        coarse_ranges = _find_median_range(
            _aggregate_buckets(large_group_rows, group, bucket), group
        )
        with_bounds = lookup_join(
            df, coarse_ranges.selectExpr(*group, "_low AS _from", "_high AS _to"), group
        )
        clamped = _aggregate_buckets(
            with_bounds, group, F.expr(f"least(greatest({value_col}, _from), _to)")
        )
        exact_ranges = _find_median_range(
            clamped.withColumns(dict.fromkeys(["_low", "_high"], F.col("_pool"))), group
        )
        if aggregates:
            exact_ranges = exact_ranges.join(
                large_group_rows.groupBy(group).agg(*aggregates), group
            )
        aggregated = _find_median_range(
            lookup_join(df, large_groups, group, "anti"), group, *aggregates
        ).unionByName(exact_ranges)

    median = f"CAST((_low + _high) * 0.5 AS decimal({decimal_type.precision + 1},{decimal_type.scale + 1})) AS median"
    return aggregated.selectExpr(
        *group, median, f"* EXCEPT ({', '.join(group)}, _low, _high)"
    )


def _aggregate_buckets(df: DataFrame, group: list[str], bucket: Column) -> DataFrame:
    """Return the total weight and value range for each group and bucket (``_pool``)."""
    return df.groupBy(*group, bucket.alias("_pool")).agg(
        F.expr("sum(_weight) AS _weight"),
        F.expr("min(_low) AS _low"),
        F.expr("max(_high) AS _high"),
    )


def _find_median_range(
    df: DataFrame, group: list[str], *aggregates: Column
) -> DataFrame:
    """Return the ``_low`` and ``_high`` bounds of the one or two rows that contain each group's weighted median."""
    value_window = Window.partitionBy(group).orderBy("_low")
    weight_sums = {
        name: F.sum("_weight").over(
            value_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, frame_end in (
            ("_through", Window.currentRow),
            ("_total", Window.unboundedFollowing),
        )
    }
    contains_median = "2 * (_through - _weight) <= _total AND 2 * _through >= _total"
    return (
        df.withColumns(weight_sums)
        .groupBy(group)
        .agg(
            F.expr(f"min(if({contains_median}, _low, NULL)) AS _low"),
            F.expr(f"max(if({contains_median}, _high, NULL)) AS _high"),
            *aggregates,
        )
    )
