"""Control totals and summaries of stored tables, used to validate a run against its expected output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.diff import CHANGE_TYPE_BY_TABLE
from rooftally.operators.joins import union_by_name
from rooftally.parallel import run_concurrently
from rooftally.schemas import LISTING_DAY_KEY, DAY_KEYS, LISTING_DAY_KEYS, TOTAL_TYPE
from rooftally.sources.tables import DayPartitionedTable
from rooftally.sources.warehouse import Warehouse

_SUM_COLUMNS = {"price_sum": "total_price", "change_sum": "change_amount"}


def compute_stored_totals(
    tables: dict[str, DayPartitionedTable], days: DataFrame
) -> DataFrame:
    """Return the row count, price sum and change sum for each table and day.

    A sum is 0 if the day has no rows, and null if the table lacks the source column.
    """
    table_dfs = run_concurrently(
        days.sparkSession, *[table.read for table in tables.values()]
    )
    requested_df = days.withColumn("table_name", F.explode(F.lit(list(tables))))
    tagged_dfs = [
        df.select(
            *DAY_KEYS,
            *[column for column in _SUM_COLUMNS.values() if column in table.schema]
        ).withColumns({"table_name": F.lit(name), "is_stored": F.lit(True)})
        for (name, table), df in zip(tables.items(), table_dfs)
    ]

    def build_sum_expr(name: str) -> Column:
        tables_with_column = [
            table_name
            for table_name, table in tables.items()
            if _SUM_COLUMNS[name] in table.schema
        ]
        sum_expr = (
            F.coalesce(F.sum(_SUM_COLUMNS[name]), F.lit(0))
            if tables_with_column
            else F.lit(None)
        )
        return (
            F.when(F.col("table_name").isin(tables_with_column), sum_expr)
            .cast(TOTAL_TYPE)
            .alias(name)
        )

    passthrough_aggs = [
        F.max(name).alias(name) for name in days.columns if name not in DAY_KEYS
    ]
    count_aggs = F.count("is_stored").alias("row_count"), F.bool_or(
        F.isnull("is_stored")
    ).alias("is_wanted")
    totals = (
        union_by_name(requested_df, *tagged_dfs)
        .groupBy(*DAY_KEYS, "table_name")
        .agg(*passthrough_aggs, *count_aggs, *map(build_sum_expr, _SUM_COLUMNS))
    )
    return totals.filter("is_wanted").drop("is_wanted")


def get_listing_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each listing's daily status: its change type if it is in a change table, otherwise ``listed``.

    ``total_price`` comes from that day's snapshot, so it is null for removed listings.
    """
    df = warehouse.snapshots.read().selectExpr(
        *LISTING_DAY_KEYS, "0 AS place", "total_price"
    )
    for status_index, name in enumerate(CHANGE_TYPE_BY_TABLE, start=1):
        df = df.union(
            warehouse.changes[name]
            .read()
            .selectExpr(*LISTING_DAY_KEYS, str(status_index), "NULL")
        )
    status = F.get(F.lit(["listed", *CHANGE_TYPE_BY_TABLE.values()]), F.max("place"))
    return df.groupBy(LISTING_DAY_KEY).agg(
        status.alias("status"), F.max("total_price").alias("total_price")
    )
