"""Reconcile stored tables against their expected contents without shuffling full rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_discrepancies(
    stored: Mapping[str, DataFrame],
    expected: Mapping[str, DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Return the ``table_name``, keys and ``fault`` of each mismatch between stored and expected tables.

    Each expected table must have one row per key. Only its columns are compared, using null-safe equality.
    ``fault`` is the first match among ``missing``, ``extra``, ``different`` and ``repeated``.

    Rows are reduced to 64-bit hashes map-side, and the hashes of all tables share a single shuffle.
    """

    def hash_rows(df: DataFrame, name: str, is_expected: bool) -> DataFrame:
        # Spark's hash skips nulls, so include null flags to detect a value shifted into an adjacent column.
        hash_inputs = [
            expr
            for column in expected[name].columns
            for expr in (F.isnull(column), column)
        ]
        output_cols = {
            "table_name": F.lit(name),
            "is_due": F.lit(is_expected),
            "content": F.xxhash64(*hash_inputs),
        }
        return df.select(
            *keys, *[value.alias(column) for column, value in output_cols.items()]
        )

    hashed_dfs = [
        hash_rows(tables[name], name, is_expected)
        for is_expected, tables in ((True, expected), (False, stored))
        for name in expected
    ]
    fault_sql = """CASE WHEN every(is_due) THEN 'missing'
                    WHEN NOT some(is_due) THEN 'extra'
                    WHEN min(content) != max(content) THEN 'different'
                    WHEN count(*) > 2 THEN 'repeated' END AS fault"""
    classified = (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy(*keys, "table_name")
        .agg(F.expr(fault_sql))
    )
    return classified.filter("fault IS NOT NULL").select("table_name", *keys, "fault")
