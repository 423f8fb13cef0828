"""Entity resolution for homes relisted under new IDs and communities with variant spellings.

Similar homes can make up a large share of a city, so they are never compared pairwise. Areas are
bucketed into cells slightly wider than the tolerance: homes in the same cell always match on area,
and matches in an adjacent cell can be decided from that cell's minimum and maximum area. Cells are
aggregated by date before any join, so each has at most one row per calendar day, however many homes
it holds. The join keys also include a period of a few weeks, so only nearby dates are compared.
"""

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.numbers import to_hundredths_sql
from rooftally.operators.calendar import filter_finished_days
from rooftally.operators.components import connected_components
from rooftally.operators.joins import lookup_join
from rooftally.schemas import LISTING_KEY, COMMUNITY_KEY, LISTING_KEYS
from rooftally.sources.scratch import materialize

# Two listings can be the same home only if these fields are equal and their areas are within tolerance.
HOME_FIELDS = ["district", "community", "layout", "floor_band", "total_floors"]
AREA_TOLERANCE = Decimal("0.50")

_AREA_TOLERANCE_HUNDREDTHS = int(AREA_TOLERANCE * 100)
_CELL_KEYS = ["city", "kind", "cell"]
_PERIOD_DAYS = 32


def relisted_homes(
    listings: DataFrame, runs: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Match each new listing to a similar one last seen up to ``max_gap_days`` before it appeared.

    The most recently seen candidate is chosen, with ties broken by closest area, then smallest ID.
    """
    first_and_last_rows = materialize(_get_first_and_last_rows(listings, runs))
    new_listings = _extract_match_attributes(first_and_last_rows, "first")
    # For each cell and date, collect the listings last seen in that cell or an adjacent one.
    candidates = (
        _extract_match_attributes(first_and_last_rows, "last")
        .groupBy(*_CELL_KEYS, "size", "last_seen")
        .agg(
            F.min("listing_id").alias("id"),
            F.min_by("total_price", "listing_id").alias("price"),
        )
        .selectExpr("*", "explode(array(-1, 0, 1)) AS side")
        .groupBy("city", "kind", F.expr("cell - side AS cell"), "last_seen")
        .agg(
            F.expr("collect_list(struct(size, id, price)) AS homes"),
            F.expr("max(if(side <= 0, size, NULL)) AS from_below"),
            F.expr("min(if(side >= 0, size, NULL)) AS from_above"),
        )
    )
    closest_match_sql = """array_min(transform(homes, home -> struct(
        abs(home.size - size), home.id AS old_listing_id, home.price AS old_total_price)))"""
    match_keys = ["city", "kind", "size", "first_seen"]
    candidates = candidates.withColumn("period", _period_index("last_seen"))
    matches = (
        new_listings.select(*match_keys, "cell")
        .distinct()
        .withColumn(
            "period", _explode_periods(f"first_seen - {max_gap_days:d}", "first_seen")
        )
        .join(candidates.hint("merge"), [*_CELL_KEYS, "period"])
        .where(f"datediff(first_seen, last_seen) BETWEEN 1 AND {max_gap_days:d}")
        .where(
            f"from_below >= size - {_AREA_TOLERANCE_HUNDREDTHS} OR from_above <= size + {_AREA_TOLERANCE_HUNDREDTHS}"
        )
        .groupBy(*match_keys, "cell")
        .agg(
            F.max("last_seen").alias("left_on"),
            F.max_by("homes", "last_seen").alias("homes"),
        )
        .selectExpr(
            *match_keys,
            "datediff(first_seen, left_on) AS gap_days",
            f"{closest_match_sql} AS old",
        )
        .select(*match_keys, "gap_days", "old.old_listing_id", "old.old_total_price")
    )
    return lookup_join(new_listings, matches, match_keys).select(
        *LISTING_KEYS,
        "old_listing_id",
        "first_seen",
        "gap_days",
        "total_price",
        "old_total_price",
    )


def cluster_listings_by_home(
    listings: DataFrame, runs: DataFrame, max_gap_days: int = 14
) -> DataFrame:
    """Cluster the listings that refer to the same home, following links transitively.

    Two similar listings are linked if neither starts more than ``max_gap_days`` after the other ends.
    A gaps-and-islands pass first merges the listings within each cell, so connected components only
    has to process links between islands in adjacent cells.
    """
    intervals = materialize(
        _extract_match_attributes(
            _get_first_and_last_rows(listings, runs), "last"
        ).drop("total_price")
    )
    group_keys = [*_CELL_KEYS, "size", "first_seen"]
    cell_window = Window.partitionBy(_CELL_KEYS).orderBy("first_seen", "size")
    previous_max_end = F.max("until").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start_id = F.when(F.col("first_seen") <= previous_max_end, None).otherwise(
        F.col("id")
    )
    interval_groups = materialize(
        intervals.groupBy(group_keys)
        .agg(
            F.date_add(F.max("last_seen"), max_gap_days).alias("until"),
            F.min("listing_id").alias("id"),
            F.count("*").alias("listings"),
        )
        .withColumn("founder", island_start_id)
        .withColumn("node", F.last("founder", ignorenulls=True).over(cell_window))
    )

    # Two intervals overlap if and only if one starts within the other.
    interval_starts = interval_groups.groupBy(
        *_CELL_KEYS, F.expr("first_seen AS start"), F.expr("node AS other")
    ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    # Clip intervals to each period, so those that span it deduplicate to one row per island and size.
    period_start_sql = f"date_from_unix_date(int(period * {_PERIOD_DAYS}))"
    clipped_bounds = [
        f"greatest(first_seen, {period_start_sql}) AS first_seen",
        f"least(until, {period_start_sql} + {_PERIOD_DAYS}) AS until",
    ]
    edges = (
        interval_groups.withColumn("period", _explode_periods("first_seen", "until"))
        .selectExpr(*_CELL_KEYS, "period", "node", "size", *clipped_bounds)
        .distinct()
        .withColumn("cell", F.expr("explode(array(cell - 1, cell + 1))"))
        .join(
            interval_starts.withColumn("period", _period_index("start")).hint("merge"),
            [*_CELL_KEYS, "period"],
        )
        .where("start BETWEEN first_seen AND until")
        .where(
            f"size BETWEEN smallest - {_AREA_TOLERANCE_HUNDREDTHS} AND largest + {_AREA_TOLERANCE_HUNDREDTHS}"
        )
        .select("city", "node", "other")
    )

    labelled = lookup_join(
        interval_groups, connected_components(edges), ["city", "node"], "left"
    )
    labelled = materialize(labelled.withColumn("home", F.coalesce("component", "node")))
    homes = labelled.groupBy("city", "home").agg(
        F.min("id").alias("home_id"),
        F.sum("listings").alias("home_listings"),
        F.min("first_seen").alias("home_first_seen"),
        F.date_sub(F.max("until"), max_gap_days).alias("home_last_seen"),
    )
    members = lookup_join(
        intervals, labelled.select(*group_keys, "home"), group_keys
    ).select(*LISTING_KEYS, "home")
    return lookup_join(members, homes, ["city", "home"]).drop("home")


def canonicalize_community_names(listings: DataFrame) -> DataFrame:
    """Map each spelling of a community name to the variant used by the most listings in its district.

    Spellings are variants of one name if they differ only in case, character width, spaces or punctuation.
    """
    name_keys = ["city", "district", "name_key"]
    spellings = materialize(
        listings.groupBy(COMMUNITY_KEY)
        .agg(F.count_distinct("listing_id").alias("listing_count"))
        .withColumn("name_key", _normalize_name(F.col("community")))
    )
    canonical_names = (
        spellings.where("name_key != ''")
        .groupBy(name_keys)
        .agg(
            F.expr("min_by(community, struct(-listing_count, community)) AS canonical"),
            F.count("*").alias("spelling_count"),
        )
        .where("spelling_count > 1")
    )
    return lookup_join(spellings, canonical_names, name_keys, "left").selectExpr(
        *COMMUNITY_KEY,
        "name_key",
        "coalesce(canonical, community) AS canonical",
        "listing_count",
        "coalesce(spelling_count, 1) AS spelling_count",
    )


def _period_index(date_sql: str) -> Column:
    return F.expr(f"floor(unix_date({date_sql}) / {_PERIOD_DAYS})")


def _explode_periods(start_date_sql: str, end_date_sql: str) -> Column:
    """Explode a date range into one row per period that it overlaps."""
    return F.explode(
        F.sequence(_period_index(start_date_sql), _period_index(end_date_sql))
    )


def _normalize_name(name: Column) -> Column:
    # Spark has no built-in Unicode normalisation. The UDF runs once per distinct spelling, not per listing row.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: "".join(
                filter(str.isalnum, unicodedata.normalize("NFKC", text).lower())
            )
        )

    return normalize_names(name)


def _get_first_and_last_rows(listings: DataFrame, runs: DataFrame) -> DataFrame:
    fields = [*HOME_FIELDS, "gross_area", "total_price"]
    # Collapse unchanged days with a hash aggregate first, so the sort-based aggregate gets few rows.
    return (
        filter_finished_days(listings, runs)
        .groupBy(*LISTING_KEY, *fields)
        .agg(
            F.min("snapshot_date").alias("since"),
            F.max("snapshot_date").alias("through"),
        )
        .groupBy(LISTING_KEY)
        .agg(
            F.min("since").alias("first_seen"),
            F.max("through").alias("last_seen"),
            F.min_by(F.struct(*fields), "since").alias("first"),
            F.max_by(F.struct(*fields), "through").alias("last"),
        )
    )


def _extract_match_attributes(
    first_and_last_rows: DataFrame, struct_col: str
) -> DataFrame:
    """Extract match attributes from each listing's first or last row. ``kind`` is a null-safe join key."""
    area_sql = to_hundredths_sql(f"{struct_col}.gross_area")
    return first_and_last_rows.selectExpr(
        *LISTING_KEYS,
        "first_seen",
        "last_seen",
        f"to_json(struct({', '.join(f'{struct_col}.{name}' for name in HOME_FIELDS)})) AS kind",
        f"{area_sql} AS size",
        f"floor({area_sql} / {_AREA_TOLERANCE_HUNDREDTHS + 1}) AS cell",
        f"{struct_col}.total_price",
    )
