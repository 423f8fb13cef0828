"""Compare snapshots to find added, removed and repriced listings.

Date pairs are given as a DataFrame of ``city``, ``snapshot_date`` and ``yesterday``, the date to
compare against; see :func:`rooftally.operators.calendar.get_comparable_days`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.functions.numbers import to_hundredths_sql, percent
from rooftally.operators.calendar import (
    get_comparable_days,
    filter_finished_days,
    build_run_calendar,
)
from rooftally.operators.joins import TableSize, fetch_by_keys, join_dimension
from rooftally.schemas import (
    LISTING_KEY,
    LISTING_DAY_KEY,
    DAY_KEYS,
    LISTING_KEYS,
    LISTING_DAY_KEYS,
)

# The change_type stored in each change table.
CHANGE_TYPE_BY_TABLE = {
    "added": "added",
    "removed": "removed",
    "drops": "drop",
    "rises": "rise",
}

# Fields that describe the home itself, excluding its prices and URL.
DESCRIPTIVE_FIELDS = [
    name
    for name in schemas.LISTING_FIELDS
    if name not in ("url", "total_price", "unit_price")
]


def compare_snapshots(
    listings: DataFrame, date_pairs: DataFrame, *fields: str
) -> DataFrame:
    """Return one row per date pair and listing present on either date.

    ``change_type`` is ``added``, ``removed``, ``drop``, ``rise`` or ``unchanged``. ``total_price``
    and each of ``fields`` are returned for both dates, with yesterday's value as ``old_<name>``. Drops
    and rises have a positive ``change_amount``, and a ``change_pct`` of the old price unless that is 0.

    Instead of joining two snapshots, each row is fanned out to the one or two comparisons it belongs
    to. A single aggregation then pairs the two sides and deduplicates them. It benefits from map-side
    partial aggregation, and its grouping key is granular enough to avoid skew.
    """
    fields = ("total_price", *fields)
    comparison_sides = date_pairs.selectExpr(
        "city",
        "snapshot_date AS report_date",
        "stack(2, snapshot_date, true, yesterday, false) AS (snapshot_date, is_today)",
    )
    paired = (
        join_dimension(listings, comparison_sides, DAY_KEYS)
        .groupBy(*LISTING_KEY, F.col("report_date").alias("snapshot_date"))
        .agg(
            *[F.expr(f"max(if(is_today, {name}, NULL)) AS {name}") for name in fields],
            *[
                F.expr(f"max(if(is_today, NULL, {name})) AS old_{name}")
                for name in fields
            ],
        )
    )
    classified = paired.selectExpr(
        "*",
        """CASE WHEN old_total_price IS NULL THEN 'added'
                WHEN total_price IS NULL THEN 'removed'
                WHEN total_price < old_total_price THEN 'drop'
                WHEN total_price > old_total_price THEN 'rise'
                ELSE 'unchanged' END AS change_type""",
        "nullif(abs(total_price - old_total_price), 0) AS change_amount",
    )
    change_pct = percent(
        to_hundredths_sql("change_amount"), to_hundredths_sql("old_total_price")
    )
    return classified.withColumn(
        "change_pct", F.when(F.isnotnull("change_amount"), change_pct)
    )


def collapse_unchanged(changes: DataFrame, is_compared: Column) -> DataFrame:
    """Keep the changes on compared days and aggregate all other rows into one summary row per day.

    ``changes`` is the output of :func:`compare_snapshots` with ``gross_area``. The summary row has a
    null listing ID. Every row gets ``homes``, the number of listings it contributes to today's
    snapshot, and their summed ``prices`` and ``areas``.
    """
    change_struct = F.struct(
        *[
            name
            for name in changes.columns
            if name not in DAY_KEYS and "area" not in name
        ]
    )
    return (
        changes.groupBy(
            *DAY_KEYS,
            F.when(
                is_compared & F.expr("change_type != 'unchanged'"), change_struct
            ).alias("change"),
        )
        .agg(
            *map(
                F.expr,
                [
                    "count(total_price) AS homes",
                    "sum(total_price) AS prices",
                    "sum(gross_area) AS areas",
                ],
            )
        )
        .select(*DAY_KEYS, "change.*", "homes", "prices", "areas")
    )


def fetch_changed_rows(
    listings: DataFrame, changes: DataFrame, size: TableSize | None = None
) -> DataFrame:
    """Fetch the full row of each changed listing: today's, or yesterday's for a removal.

    ``changes`` is the output of :func:`compare_snapshots` with ``unit_price``; pass its ``size`` if
    already known. Only a few percent of rows change, so changes are detected on a narrow projection
    first and the wide rows are fetched only for those keys.
    """
    changed_keys = changes.filter("change_type != 'unchanged'").selectExpr(
        *LISTING_KEYS,
        "snapshot_date AS report_date",
        "if(change_type = 'removed', snapshot_date - 1, snapshot_date) AS snapshot_date",
        "change_type",
        "old_total_price",
        "change_amount",
        "change_pct",
        "old_unit_price",
    )
    changed_rows = fetch_by_keys(
        listings.selectExpr(*schemas.LISTINGS), changed_keys, LISTING_DAY_KEY, size
    )
    return changed_rows.drop("snapshot_date").withColumnRenamed(
        "report_date", "snapshot_date"
    )


def build_change_table(changed_rows: DataFrame, table_name: str) -> DataFrame:
    """Build the ``added``, ``removed``, ``drops`` or ``rises`` table from :func:`fetch_changed_rows` output."""
    filtered = changed_rows.filter(
        F.col("change_type") == CHANGE_TYPE_BY_TABLE[table_name]
    )
    return filtered.selectExpr(*schemas.CHANGE_TABLES[table_name])


def compute_daily_changes(
    listings: DataFrame, runs: DataFrame, table_name: str
) -> DataFrame:
    """Compute one change table across all comparable days; see :func:`build_change_table`."""
    changes = compare_snapshots(listings, get_comparable_days(runs), "unit_price")
    filtered = changes.filter(F.col("change_type") == CHANGE_TYPE_BY_TABLE[table_name])
    return build_change_table(fetch_changed_rows(listings, filtered), table_name)


def detect_corrections(versions: DataFrame) -> DataFrame:
    """Find the listings ``inserted``, ``deleted`` or ``updated`` by a new version of a day's snapshot.

    ``versions`` holds both the old and new rows, distinguished by ``is_new``. For updates,
    ``changed_fields`` lists the sorted names of the fields that differ under null-safe comparison.
    """
    fields = sorted(schemas.LISTING_FIELDS)
    row_struct = F.struct(*fields)
    paired = versions.groupBy(LISTING_DAY_KEY).agg(
        F.any_value(F.when(~F.col("is_new"), row_struct), True).alias("old"),
        F.any_value(F.when(F.col("is_new"), row_struct), True).alias("new"),
    )
    changed_fields_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in fields
    )
    return paired.filter("old IS DISTINCT FROM new").selectExpr(
        *LISTING_DAY_KEYS,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS operation",
        "new.total_price AS total_price",
        "old.total_price AS old_total_price",
        f"if(old IS NULL OR new IS NULL, NULL, array_compact(array({changed_fields_sql}))) AS changed_fields",
    )


def diff_since_previous_run(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the changes since each city's previous finished run, regardless of missed runs in between."""
    date_pairs = build_run_calendar(runs).filter("previous_run IS NOT NULL")
    date_pairs = date_pairs.selectExpr(*DAY_KEYS, "previous_run AS yesterday")
    return (
        compare_snapshots(listings, date_pairs)
        .filter("change_type != 'unchanged'")
        .transform(join_dimension, date_pairs, DAY_KEYS)
        .selectExpr(
            *LISTING_DAY_KEYS,
            "yesterday AS previous_date",
            "datediff(snapshot_date, yesterday) AS gap_days",
            "change_type",
            "total_price",
            "old_total_price",
        )
    )


def get_top_price_drops(
    listings: DataFrame, runs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's largest price drops by percentage, excluding drops to 0 as data errors."""
    rank_window = Window.partitionBy(DAY_KEYS).orderBy(
        F.desc("change_pct"), F.desc("change_amount"), "listing_id"
    )
    # Spark also applies the rank filter before the shuffle, so each task emits at most `top_n` rows per day.
    ranked = (
        compare_snapshots(listings, get_comparable_days(runs))
        .filter("change_type = 'drop' AND total_price > 0")
        .withColumn("drop_rank", F.row_number().over(rank_window))
        .filter(F.col("drop_rank") <= top_n)
    )
    price_cols = ["total_price", "old_total_price", "change_amount", "change_pct"]
    with_location = fetch_by_keys(
        listings.select(*LISTING_DAY_KEYS, "district", "community"),
        ranked,
        LISTING_DAY_KEY,
    )
    return with_location.select(
        *DAY_KEYS, "drop_rank", "listing_id", "district", "community", *price_cols
    )


def detect_attribute_changes(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per day, retained listing and changed descriptive field, with values as strings.

    Changes are rare, so each listing is first collapsed to one row per distinct set of values, with
    its dates stored in 64-day bitmaps. Only the boundaries of consecutive date ranges are then matched.
    """
    versions = (
        filter_finished_days(listings, runs)
        .groupBy(
            *LISTING_KEY,
            F.expr("unix_date(snapshot_date) >> 6 AS page"),
            *DESCRIPTIVE_FIELDS,
        )
        .agg(F.expr("bit_or(1L << (unix_date(snapshot_date) & 63)) AS days"))
    )
    boundaries_sql = """concat(
        transform(filter(sequence(0, 63), n -> getbit(days & ~shiftleft(days, 1), n) = 1),
                  n -> struct(n AS offset, true AS begins)),
        transform(filter(sequence(0, 63), n -> getbit(days & ~shiftrightunsigned(days, 1), n) = 1),
                  n -> struct(n + 1 AS offset, false AS begins)))"""
    string_casts_sql = ", ".join(
        f"CAST({name} AS string)" for name in DESCRIPTIVE_FIELDS
    )
    changes = (
        versions.selectExpr(
            *LISTING_KEYS,
            "page",
            f"array({string_casts_sql}) AS wording",
            f"inline({boundaries_sql})",
        )
        .groupBy(
            *LISTING_KEY,
            F.expr("date_from_unix_date(page * 64 + offset) AS snapshot_date"),
        )
        .agg(
            F.expr("max(if(begins, NULL, wording)) AS old_value"),
            F.expr("max(if(begins, wording, NULL)) AS new_value"),
        )
        .filter("old_value != new_value")
    )
    return (
        changes.withColumn("field", F.lit(DESCRIPTIVE_FIELDS))
        .selectExpr(
            *LISTING_DAY_KEYS, "inline(arrays_zip(field, old_value, new_value))"
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
