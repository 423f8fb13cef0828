"""Compare asking prices with those of other homes in the same community or district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import (
    YUAN_PER_PRICE_UNIT,
    avg_unit_price,
    to_hundredths_sql,
    price_per_m2,
)
from rooftally.functions.text import NO_DATA, trim
from rooftally.operators.calendar import (
    IS_PRICED,
    current_listings,
    filter_finished_days,
)
from rooftally.operators.joins import lookup_join
from rooftally.operators.ordered import (
    aggregate_with_median,
    add_preceding_max,
    add_running_totals,
)
from rooftally.schemas import COMMUNITY_KEY, DAY_KEYS, LISTING_KEYS, LISTING_DAY_KEYS
from rooftally.sources.scratch import materialize

PREMIUM_ATTRIBUTES = [
    "layout",
    "orientation",
    "floor_band",
    "decoration",
    "elevator",
    "property_use",
]

# Block size for running totals over area, in hundredths of a square metre.
_AREA_BLOCK_SIZE = 1024


def compute_attribute_premiums(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute, per attribute value, the ratio of current asking prices to the community's price per square metre."""
    fields = ["district", "community", "total_price", "gross_area", *PREMIUM_ATTRIBUTES]
    homes = materialize(current_listings(listings.filter(IS_PRICED), runs, *fields))
    community_prices = homes.groupBy(COMMUNITY_KEY).agg(
        F.expr("CAST(sum(total_price) AS double) / sum(gross_area) AS level")
    )
    normalized_value = F.coalesce(F.nullif(trim("value"), F.lit("")), F.lit(NO_DATA))
    return (
        lookup_join(homes, community_prices, COMMUNITY_KEY)
        .unpivot(
            ["city", "total_price", "gross_area", "level"],
            PREMIUM_ATTRIBUTES,
            "attribute",
            "value",
        )
        .groupBy("city", "attribute", normalized_value.alias("value"))
        .agg(
            F.count("*").alias("listing_count"),
            avg_unit_price(),
            F.expr("sum(total_price) / sum(gross_area * level) AS price_ratio"),
        )
    )


def price_against_comparables(
    listings: DataFrame, runs: DataFrame, area_pct: int = 10
) -> DataFrame:
    """Compare each current home's price with others of the same community and layout and a similar area.

    Avoids a pairwise self-join by using running totals ordered by area: the sum over any area range
    is the difference between two prefix sums.
    """
    peer_keys = [*COMMUNITY_KEY, "layout"]
    fields = ["district", "community", "layout", "total_price", "gross_area"]
    homes = current_listings(listings.filter(IS_PRICED), runs, *fields)
    homes = materialize(
        homes.withColumn("size", F.expr(to_hundredths_sql("gross_area")))
    )
    totals_by_size = homes.groupBy(*peer_keys, "size").agg(
        F.count("*").alias("homes"),
        F.sum("total_price").alias("prices"),
        F.sum("gross_area").alias("areas"),
    )
    # Emit three events per size: one adds its totals, and two read the prefix sums just below
    # its lower bound and at its upper bound.
    events_sql = f"""stack(3,
        size, 0,
        (size * {100 - area_pct:d} - 1) div 100, -1,
        (size * {100 + area_pct:d}) div 100, 1) AS (place, reading)"""
    events = totals_by_size.selectExpr("*", events_sql).selectExpr(
        "*", f"place div {_AREA_BLOCK_SIZE} AS block"
    )
    measures = ["homes", "prices", "areas"]
    total_exprs = {
        f"{name}_so_far": F.expr(f"if(reading = 0, {name}, 0)") for name in measures
    }
    range_totals = (
        add_running_totals(
            materialize(events), peer_keys, ["block"], ["place"], total_exprs
        )
        .groupBy(*peer_keys, "size")
        .agg(*[F.expr(f"sum(reading * {name}_so_far) AS {name}") for name in measures])
    )
    yuan_per_unit = YUAN_PER_PRICE_UNIT
    return (
        lookup_join(homes, range_totals, [*peer_keys, "size"])
        .selectExpr(
            *LISTING_KEYS,
            "homes - 1 AS comp_count",
            f"try_divide(double(prices - total_price) * {yuan_per_unit}, areas - gross_area) AS comp_unit_price",
            f"double(total_price) * {yuan_per_unit} / gross_area AS own_unit_price",
        )
        .selectExpr(
            "* EXCEPT (own_unit_price)",
            "own_unit_price / comp_unit_price AS price_ratio",
        )
    )


def find_price_outliers(
    listings: DataFrame, runs: DataFrame, factor: int = 2, min_peers: int = 5
) -> DataFrame:
    """Return listings whose price per square metre differs from their community's daily median by over ``factor`` times."""
    peer_keys = [*COMMUNITY_KEY, "snapshot_date"]
    m2_price = price_per_m2(
        to_hundredths_sql("total_price"), to_hundredths_sql("gross_area")
    )
    prices = filter_finished_days(listings.filter(IS_PRICED), runs).select(
        *peer_keys, "listing_id", m2_price.alias("price_per_m2")
    )
    # Most communities have too few listings or too narrow a price range to contain an outlier. Duplicates
    # cannot cause false negatives in this pre-filter, so only the remaining communities' rows are shuffled.
    candidate_groups = (
        prices.groupBy(peer_keys)
        .agg(
            F.expr(
                f"count(*) >= {min_peers:d} AND max(price_per_m2) > min(price_per_m2) * {factor} AS is_spread"
            )
        )
        .filter("is_spread")
    )
    candidates = materialize(
        lookup_join(prices, candidate_groups, peer_keys, "semi").distinct()
    )
    medians = aggregate_with_median(
        candidates, peer_keys, "price_per_m2", F.count("*").alias("peer_count")
    )
    direction_sql = f"""CASE WHEN price_per_m2 > median * {factor} THEN 'high'
                         WHEN price_per_m2 * {factor} < median THEN 'low' END AS direction"""
    return (
        lookup_join(
            candidates, medians.filter(F.col("peer_count") >= min_peers), peer_keys
        )
        .selectExpr(
            *LISTING_DAY_KEYS,
            "price_per_m2",
            "median AS median_per_m2",
            "peer_count",
            direction_sql,
        )
        .filter("direction IS NOT NULL")
    )


def compute_budget_frontier(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the homes on the Pareto frontier of lowest price and largest area, per day and district.

    ``next_price`` is the lowest price of a larger home in the district, and ``city_best`` flags homes that
    are also on the city-wide frontier. Avoids a pairwise self-join by taking the largest area at each price
    and comparing it with the running maximum over lower prices.
    """
    district_keys = [*DAY_KEYS, "district"]
    price_sql = to_hundredths_sql("total_price")
    price_area_cols = ["total_price", "gross_area"]

    def find_pareto_frontier(df: DataFrame, group_keys: list[str]) -> DataFrame:
        max_areas = materialize(
            df.groupBy(*group_keys, "total_price").agg(
                F.max("gross_area").alias("gross_area")
            )
        )
        with_preceding_max = add_preceding_max(
            max_areas, group_keys, price_sql, "gross_area", "for_less"
        )
        return with_preceding_max.filter(
            "for_less IS NULL OR gross_area > for_less"
        ).drop("for_less")

    homes = filter_finished_days(listings.filter(IS_PRICED), runs).select(
        *LISTING_DAY_KEYS, "district", *price_area_cols
    )
    district_frontier = materialize(find_pareto_frontier(homes, district_keys))
    frontier = (
        add_preceding_max(
            district_frontier,
            district_keys,
            f"-{price_sql}",
            "-total_price",
            "next_negated",
        )
        .join(
            find_pareto_frontier(district_frontier, DAY_KEYS).withColumn(
                "in_city", F.lit(True)
            ),
            [*DAY_KEYS, *price_area_cols],
            "left",
        )
        .selectExpr(
            *district_keys,
            *price_area_cols,
            "-next_negated AS next_price",
            "in_city IS NOT NULL AS city_best",
        )
    )
    return (
        lookup_join(homes, frontier, [*district_keys, *price_area_cols])
        .select(*homes.columns, "next_price", "city_best")
        .distinct()
    )
