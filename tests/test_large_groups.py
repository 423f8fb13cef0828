"""Tests that force large-data code paths on small inputs and compare them with brute-force results."""

import math
import statistics
from collections import defaultdict
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.operators import joins, ordered
from rooftally.operators.components import connected_components
from rooftally.queries import get_all_queries
from tests.support.tables import (
    assert_same_rows,
    make_listing,
    runs,
    settings,
    run_duckdb_query,
    write_tables,
)

NO_BROADCAST_SETTINGS = {
    joins.BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize(
    ("how", "hot_key", "hot_id"),
    [
        *((how, "0", "id") for how in ("inner", "left", "semi", "anti")),
        ("left", "NULL", "id"),
        ("left", "0", "0"),
    ],
)
def test_salted_lookup_join_matches_plain_join_and_reduces_skew(
    spark, how, hot_key, hot_id
):
    skewed_df = spark.range(0, 9000, 1, 100).selectExpr(
        f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id > 9 THEN id % 700 END AS key",
        f"if(id % 2 = 0, {hot_id}, id) AS id",
    )
    lookup_df = spark.range(600).selectExpr("id AS key", "id * 2 AS value")
    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, NO_BROADCAST_SETTINGS | shuffle_settings):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 900


@pytest.mark.parametrize(
    "extra", ["map('id', id)", "array(struct(map('id', id)))", "parse_json(string(id))"]
)
def test_salted_join_preserves_unhashable_columns(spark, extra):
    df = spark.range(300).selectExpr("greatest(id % 9, 5) AS key", f"{extra} AS extra")
    lookup_df = spark.range(8).selectExpr("id AS key", "id * 2 AS value")
    select_exprs = ["key", "value", "to_json(extra) AS extra"]
    joined_df = joins.salted_join(df, lookup_df, ["key"])
    assert_same_rows(
        joined_df.selectExpr(select_exprs),
        df.join(lookup_df, "key").selectExpr(select_exprs),
    )


def test_fetch_by_keys_without_broadcast_returns_each_match_once(spark):
    df = spark.range(-20_000, 20_000).selectExpr(
        "id div 2 AS key", "string(id div 2) AS text"
    )
    keys_df = spark.range(-15_000, 15_000, 7).selectExpr("id AS key", "-id AS note")
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_same_rows(
            joins.fetch_by_keys(df, keys_df, ["key"]),
            df.join(keys_df, "key").distinct(),
        )


def test_broadcast_threshold_uses_measured_bytes_not_row_count(spark):
    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(10).select(
            "id", F.repeat(F.lit("x"), text_length).alias("text")
        )
        return (
            joins.lookup_join(spark.range(99), lookup_df, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with settings(spark, {joins.BROADCAST_BYTES_CONF: "10000"}):
        assert "SortMergeJoin" not in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(10_000)


@pytest.mark.parametrize("rows_per_task", [0, 50, 10**6])
@pytest.mark.parametrize("counted_first", [False, True])
def test_medians_are_exact_for_groups_of_any_size(spark, rows_per_task, counted_first):
    rng = Random(5)
    samplers = [
        lambda: rng.randint(-(10**11), 10**11),
        lambda: 5_000_000 + rng.randint(0, 40),
        lambda: rng.choice([-1, 0, 10**9]),
    ]
    sizes = (1, 2, 51, 400, 401)
    groups = dict(
        enumerate(
            [Decimal(sampler()) / 100 for _ in range(size)]
            for sampler in samplers
            for size in sizes
        )
    )
    df = spark.createDataFrame(
        [(key, v) for key, group in groups.items() for v in group],
        "key int, v decimal(12,2)",
    )
    df, weight = (
        (df.groupBy("key", "v").count(), "count") if counted_first else (df, "1")
    )
    medians_df = ordered.aggregate_with_median(
        df, ["key"], "v", F.max("v"), weight=weight, rows_per_task=rows_per_task
    )
    assert {key: tuple(aggregates) for key, *aggregates in medians_df.collect()} == {
        key: (statistics.median(group), max(group)) for key, group in groups.items()
    }


@pytest.mark.parametrize("edges_per_task", [0, 60, 10**6])
def test_connected_components_handles_long_chains(spark, edges_per_task):
    nodes = Random(7).sample(range(10_000), 400)
    chain = nodes[:250]
    star = nodes[250:350]
    pairs = nodes[350:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    rows = [("aa", *edge) for edge in edges] + [("bb", chain[0], star[0])]
    labels_df = connected_components(
        spark.createDataFrame(rows, "city string, node long, other long"),
        edges_per_task,
    )
    nodes_by_component = defaultdict(list)
    for city, node, component in labels_df.collect():
        nodes_by_component[city, component].append(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2]), [chain[0], star[0]]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Input directory with dense clusters about 500 m apart, plus duplicate, scattered and near-pole coordinates."""
    rng, points = Random(11), []
    degrees_per_metre = 180 / math.pi / 6_371_000
    x = 0.0
    for _ in range(14):
        x += rng.uniform(520, 560)
        points += [(x + rng.uniform(-22, 22), rng.uniform(-22, 22)) for _ in range(45)]
    points += [(0.0, 4000.0)] * 60 + [
        (rng.uniform(0, 9000), rng.uniform(1200, 9000)) for _ in range(250)
    ]
    coordinates = [
        (10 + x * degrees_per_metre, y * degrees_per_metre) for x, y in points
    ]
    coordinates += [
        (rng.uniform(1, 179), rng.choice([90, 89.9955, 89.995])) for _ in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        listings=[
            make_listing(1, n, community=str(n)) for n in range(len(coordinates))
        ],
        runs=runs(1),
        cities=[{"city": "aa", "city_name": "甲"}],
        geocode_replies=[
            {
                "address": f"甲市north区{n}",
                "attempt": 1,
                "body": f"<lng>{lng:.6f}</lng><lat>{lat:.6f}</lat>",
            }
            for n, (lng, lat) in enumerate(coordinates)
        ],
    )


@pytest.fixture(scope="module")
def look_alike_dir(tmp_path_factory) -> str:
    """Input directory with near-duplicate listings in one community, varying only in area, price and dates."""
    rng, rows = Random(13), []
    for listing_id in range(700):
        start_day, area = rng.randrange(150), str(
            Decimal(rng.randrange(5000, 9500)) / 100
        )
        rows += [
            make_listing(start_day + n, listing_id, str(rng.randint(90, 110)), area)
            for n in {0, rng.randrange(9)}
        ]
    for n in range(300):
        rows.append(
            make_listing(
                160, 1000 + n, str(100 + n), str(Decimal(rng.randrange(900, 2400)) / 20)
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("look_alike"), listings=rows, runs=runs(*range(161))
    )


@pytest.mark.parametrize(
    "name", ["relisted_homes", "home_identity_clusters", "comparable_listings"]
)
def test_near_duplicate_matching_equals_all_pairs_comparison(
    spark, look_alike_dir, name
):
    assert_same_rows(
        get_all_queries()[name](spark, look_alike_dir),
        run_duckdb_query(look_alike_dir, name),
    )


def least_squares_index(rows: list[dict]) -> list[dict]:
    """Compute one district's price index from the full design matrix, with a column for each listing and each day."""
    dates = sorted({row["snapshot_date"] for row in rows})
    column_indices = {
        key: n for n, key in enumerate([*dates, *{row["listing_id"] for row in rows}])
    }
    design_matrix = np.zeros((len(rows), len(column_indices)))
    for n, row in enumerate(rows):
        design_matrix[
            n, [column_indices[row["snapshot_date"]], column_indices[row["listing_id"]]]
        ] = 1
    effects = np.linalg.lstsq(
        design_matrix, [math.log(row["total_price"]) for row in rows], rcond=None
    )[0]

    connected_dates = {dates[0]}
    for _ in dates:
        connected_ids = {
            row["listing_id"] for row in rows if row["snapshot_date"] in connected_dates
        }
        connected_dates = {
            row["snapshot_date"] for row in rows if row["listing_id"] in connected_ids
        }
    return [
        {
            "city": rows[0]["city"],
            "district": rows[0]["district"],
            "snapshot_date": date,
            "listing_count": int(design_matrix[:, n].sum()),
            "price_index": (
                100 * math.exp(effects[n] - effects[0])
                if date in connected_dates
                else None
            ),
        }
        for n, date in enumerate(dates)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "look_alike_dir"])
def test_repeat_price_index_matches_full_least_squares_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows_by_district = defaultdict(list)
    for row in run_duckdb_query(folder, "snapshots"):
        if row["total_price"] > 0:
            rows_by_district[row["city"], row["district"]].append(row)
    expected = [
        point
        for rows in rows_by_district.values()
        for point in least_squares_index(rows)
    ]
    assert_same_rows(get_all_queries()["repeat_price_index"](spark, folder), expected)
