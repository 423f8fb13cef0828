"""Price indexes that control for changes in the listing mix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.numbers import avg_unit_price
from rooftally.operators.calendar import get_comparable_days, build_run_calendar
from rooftally.operators.diff import compare_snapshots
from rooftally.operators.joins import join_dimension
from rooftally.schemas import DAY_KEYS, METRIC_TYPE, LISTING_DAY_KEYS
from rooftally.sources.scratch import materialize


def compute_matched_index(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute a chained index from the geometric mean price ratio of listings matched across consecutive runs."""
    days = build_run_calendar(runs).selectExpr(*DAY_KEYS, "previous_run AS yesterday")
    log_price_ratio = F.expr(
        "ln(CAST(total_price AS double) / CAST(old_total_price AS double))"
    )
    daily_links = (
        compare_snapshots(listings.filter("total_price > 0"), days)
        .groupBy(DAY_KEYS)
        .agg(
            F.count(log_price_ratio).alias("pair_count"),
            F.avg(log_price_ratio).alias("log_link"),
        )
    )
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy("city").orderBy("snapshot_date")
    )
    return (
        days.join(daily_links, DAY_KEYS, "left")
        .fillna(0, ["pair_count", "log_link"])
        .select(
            *DAY_KEYS,
            "pair_count",
            F.exp("log_link").alias("link_ratio"),
            (F.exp(cumulative_log_link) * 100).alias("price_index"),
        )
    )


def decompose_price_change(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Decompose the daily change in average unit price into removal, repricing and addition effects."""

    def null_if_unmatched(column: str) -> str:
        return f"if(change_type IN ('added', 'removed'), NULL, {column})"

    days = get_comparable_days(runs)
    averages = (
        compare_snapshots(listings, days, "gross_area")
        .groupBy(DAY_KEYS)
        .agg(
            avg_unit_price("old_total_price", "old_gross_area").alias("old_avg"),
            avg_unit_price(
                null_if_unmatched("old_total_price"),
                null_if_unmatched("old_gross_area"),
            ).alias("old_kept_avg"),
            avg_unit_price(
                null_if_unmatched("total_price"), null_if_unmatched("gross_area")
            ).alias("new_kept_avg"),
            avg_unit_price().alias("new_avg"),
        )
    )
    return (
        days.select(DAY_KEYS)
        .join(averages, DAY_KEYS, "left")
        .selectExpr(
            "*",
            f"CAST(old_kept_avg - old_avg AS {METRIC_TYPE}) AS removal_effect",
            f"CAST(new_kept_avg - old_kept_avg AS {METRIC_TYPE}) AS repricing_effect",
            f"CAST(new_avg - new_kept_avg AS {METRIC_TYPE}) AS addition_effect",
        )
    )


def compute_repeat_index(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute a constant-quality index per district by regressing log price on listing and day fixed effects.

    Demeaning eliminates the listing effects, leaving one least-squares normal equation per day.
    Spark aggregates the equations over all listings and passes only the sums to the solver, so its
    input size depends on the number of days rather than the number of listings in the district.
    """
    district_keys = ["city", "district"]
    listing_window = Window.partitionBy("listing_id", *district_keys)
    day_window = listing_window.orderBy("day_no")
    observations = materialize(
        join_dimension(
            listings.filter("total_price > 0"), build_run_calendar(runs), DAY_KEYS
        )
        .select(*LISTING_DAY_KEYS, "district", "day_no", "total_price")
        .distinct()
        .select(
            *LISTING_DAY_KEYS,
            "district",
            "day_no",
            (
                F.ln("total_price") - F.avg(F.ln("total_price")).over(listing_window)
            ).alias("deviation"),
            F.count("*").over(listing_window).alias("sightings"),
            F.lag("day_no").over(day_window).alias("previous"),
            F.lead("day_no").over(day_window).alias("next"),
        )
    )
    daily_totals = observations.groupBy(*district_keys, "snapshot_date", "day_no").agg(
        F.count("*").alias("listing_count"), F.sum("deviation").alias("deviation")
    )
    # A listing contributes to every pair of days it is observed on. Encode this as a sparse 2D difference
    # array of the days it appears (+1) and disappears (-1); prefix sums reconstruct the full matrix.
    transitions_sql = """array_compact(array(
        if(previous <=> day_no - 1, NULL, struct(day_no AS day, 1 AS sign)),
        if(next <=> day_no + 1, NULL, struct(day_no + 1 AS day, -1 AS sign))))"""
    day_pair_deltas = (
        observations.selectExpr(
            *district_keys,
            "listing_id",
            "sightings",
            f"explode({transitions_sql}) AS turn",
        )
        .groupBy("listing_id", *district_keys, "sightings")
        .agg(F.collect_list("turn").alias("turns"))
        .selectExpr(*district_keys, "sightings", "turns", "explode(turns) AS one")
        .selectExpr(*district_keys, "sightings", "one", "explode(turns) AS other")
        .groupBy(
            *district_keys,
            F.expr("one.day AS day_no"),
            F.expr("other.day AS other_day_no"),
        )
        .agg(
            F.expr("sum(one.sign * other.sign) AS shared"),
            F.expr("sum(one.sign * other.sign / sightings) AS weight"),
        )
    )

    def solve_district_index(days: pa.Table, deltas: pa.Table) -> pa.Table:
        days = days.sort_by("day_no")
        day_numbers = days["day_no"].to_numpy()
        num_days = days.num_rows
        indices = tuple(
            np.searchsorted(day_numbers, deltas[key].to_numpy())
            for key in ("day_no", "other_day_no")
        )

        def build_day_matrix(column: str) -> np.ndarray:
            matrix = np.zeros((num_days + 1, num_days + 1))
            np.add.at(matrix, indices, deltas[column].to_numpy())
            return matrix.cumsum(0).cumsum(1)[:num_days, :num_days]

        adjacency = build_day_matrix("shared") > 0
        reachable = frontier = np.arange(num_days) == 0
        while frontier.any():
            frontier = adjacency[frontier].any(0) & ~reachable
            reachable = reachable | frontier

        free_days = np.flatnonzero(reachable)[1:]
        normal_matrix = np.diag(days["listing_count"].to_numpy()) - build_day_matrix(
            "weight"
        )
        day_effects = np.zeros(num_days)
        day_effects[free_days] = np.linalg.solve(
            normal_matrix[np.ix_(free_days, free_days)],
            days["deviation"].to_numpy()[free_days],
        )
        price_index = pa.array(100 * np.exp(day_effects), mask=~reachable)
        return days.drop_columns(["day_no", "deviation"]).append_column(
            "price_index", price_index
        )

    schema = "city string, district string, snapshot_date date, listing_count bigint, price_index double"
    return (
        daily_totals.groupBy(district_keys)
        .cogroup(day_pair_deltas.groupBy(district_keys))
        .applyInArrow(solve_district_index, schema)
    )
