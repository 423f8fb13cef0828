"""Repair stored snapshots so that price errors and failed page fetches are not reported as market changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.functions.numbers import to_hundredths_sql, price_per_m2
from rooftally.operators.calendar import (
    IS_PRICED,
    filter_finished_days,
    build_run_calendar,
    snapshots,
)
from rooftally.operators.joins import join_dimension, lookup_join
from rooftally.operators.ordered import aggregate_with_median
from rooftally.schemas import LISTING_KEY, LISTING_DAY_KEY, DAY_KEYS
from rooftally.sources.scratch import materialize

REPAIRED_LISTINGS_SCHEMA = schemas.LISTINGS | {"repair": "string", "price_date": "date"}

_REPAIR_COLUMNS = ["snapshot_date", "total_price", "unit_price", "repair", "price_date"]


def repair_snapshots(
    listings: DataFrame, runs: DataFrame, factor: int = 5
) -> DataFrame:
    """Return the rows of finished days with invalid prices imputed and one-day gaps filled. Duplicates are kept.

    A price is invalid if it is not positive, or differs from that day's district median per square metre by
    more than ``factor`` times. Such a row takes its prices from the listing's latest earlier valid row, falling
    back to the first later one (``repair`` is ``price``), or is left unchanged (``unresolved``). A listing
    missing for exactly one finished day is forward-filled from the previous day's repaired row (``filled``).
    ``price_date`` is the date of the stored row that supplied the price.

    Repairs are computed on a narrow projection and joined back to the wide rows, most of which need none.
    """
    repairs = _build_repairs(
        _flag_valid_prices(listings, runs, factor), build_run_calendar(runs)
    )
    joined = lookup_join(
        filter_finished_days(listings, runs), repairs, LISTING_DAY_KEY, "left"
    )
    original_sql = _version_struct_sql(
        "snapshot_date", "total_price", "unit_price", "string(NULL)", "snapshot_date"
    )
    passthrough_cols = [
        name for name in schemas.LISTINGS if name not in _REPAIR_COLUMNS
    ]
    return joined.selectExpr(
        *passthrough_cols, f"inline(coalesce(versions, array({original_sql})))"
    ).select(*REPAIRED_LISTINGS_SCHEMA)


def _flag_valid_prices(listings: DataFrame, runs: DataFrame, factor: int) -> DataFrame:
    district_keys = [*DAY_KEYS, "district"]
    m2_price = F.when(
        F.expr(IS_PRICED),
        price_per_m2(to_hundredths_sql("total_price"), to_hundredths_sql("gross_area")),
    )
    prices = snapshots(
        listings, runs, "district", "total_price", "unit_price", "gross_area"
    )
    prices = materialize(prices.withColumn("rate", m2_price).drop("gross_area"))
    medians = aggregate_with_median(
        prices.filter("rate IS NOT NULL"), district_keys, "rate"
    )
    is_valid_sql = f"total_price > 0 AND (rate > median * {factor:d} OR rate * {factor:d} < median) IS NOT TRUE AS sound"
    return lookup_join(prices, medians, district_keys, "left").selectExpr(
        "*", is_valid_sql
    )


def _build_repairs(flagged_prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the output ``versions`` of each row that has an invalid price or precedes a one-day gap."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("day_no")
    full_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = F.struct("total_price", "unit_price", "snapshot_date")
    valid_prices = F.when(F.col("sound"), prices)
    source_prices = F.coalesce(
        F.last(valid_prices, True).over(listing_window),
        F.first(valid_prices, True).over(full_window),
        prices,
    )
    precedes_gap = F.lead("day_no").over(listing_window).eqNullSafe(F.col("day_no") + 2)

    def build_version_sql(date_sql: str, repair_sql: str) -> str:
        return _version_struct_sql(
            date_sql,
            "donor.total_price",
            "donor.unit_price",
            repair_sql,
            "donor.snapshot_date",
        )

    repair_sql = "CASE WHEN donor.snapshot_date != snapshot_date THEN 'price' WHEN NOT sound THEN 'unresolved' END"
    current_sql = build_version_sql("snapshot_date", repair_sql)
    filled_sql = build_version_sql("next_run", "'filled'")
    return (
        join_dimension(flagged_prices, calendar, DAY_KEYS)
        .withColumns({"donor": source_prices, "before_hole": precedes_gap})
        .filter("NOT sound OR before_hole")
        .selectExpr(
            *LISTING_DAY_KEY,
            f"if(before_hole, array({current_sql}, {filled_sql}), array({current_sql})) AS versions",
        )
    )


def _version_struct_sql(*values: str) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for value, name in zip(values, _REPAIR_COLUMNS))})"
