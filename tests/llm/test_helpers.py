import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rooftally.llm import components
from rooftally.llm.components import connected_components
from rooftally.llm.rows import (
    _build_bitmaps,
    _build_range_filters,
    with_row_address,
    keep_rows_by_address,
    drop_rows_by_address,
    stored,
    materialize_if_needed,
    unpack_row,
)
from rooftally.llm.running import GroupOrdering, running_min, running_sum
from tests.llm.corpus import get_executed_plan, collect_sorted_tuples
from tests.support.tables import settings


@pytest.mark.parametrize("per_broadcast", [1000, 3])
def test_filters_rows_by_address_in_single_or_multiple_batches(spark, per_broadcast):
    addressed_df = with_row_address(
        spark.range(0, 30_000, numPartitions=4).selectExpr(
            "id AS position", "'x' AS file", "1 AS row"
        )
    )
    selected_df = addressed_df.filter("row.position % 63 = 0 AND row.position < 20000")

    filtered_df = unpack_row(
        keep_rows_by_address(addressed_df, selected_df, per_broadcast)
    )
    assert filtered_df.columns == ["position", "file", "row"]
    assert collect_sorted_tuples(filtered_df) == [
        (position, "x", 1) for position in range(0, 20_000, 63)
    ]
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert (
        drop_rows_by_address(addressed_df, selected_df, per_broadcast).count()
        == 30_000 - filtered_df.count()
    )


def test_batch_filtered_rows_are_not_rematerialized(spark):
    source_df = stored(spark.range(0, 400, numPartitions=4))
    addressed_df = with_row_address(source_df)
    filtered_df = unpack_row(
        keep_rows_by_address(
            addressed_df, addressed_df.filter("row.id % 2 = 0"), per_broadcast=2
        )
    )
    assert materialize_if_needed(filtered_df, source_df) is filtered_df
    assert not set(
        materialize_if_needed(source_df.filter("id > 7"), source_df).inputFiles()
    ) & set(source_df.inputFiles())


def test_batch_filter_prunes_other_files(spark):
    addressed_df = with_row_address(spark.range(0, 400, numPartitions=4))
    batch_df = addressed_df.filter(F.col("file").isin([addressed_df.first()["file"]]))
    assert (addressed_df.rdd.getNumPartitions(), batch_df.rdd.getNumPartitions()) == (
        4,
        1,
    )


def test_range_filters_cover_all_rows_and_scan_few_files_each(spark):
    addressed_df = with_row_address(spark.range(0, 800, numPartitions=8))
    blocks_df = addressed_df.withColumn("block", F.shiftright("position", 12))
    batches = [
        blocks_df.filter(range_filter)
        for range_filter in _build_range_filters(
            _build_bitmaps(addressed_df), per_broadcast=2
        )
    ]
    assert [batch_df.count() for batch_df in batches] == [200] * 4
    assert [batch_df.rdd.getNumPartitions() for batch_df in batches] == [3, 3, 3, 2]


def test_file_exceeding_broadcast_limit_is_split_into_batches(spark):
    addressed_df = with_row_address(spark.range(0, 5 * 4096, numPartitions=1))
    bitmaps_df = _build_bitmaps(addressed_df)
    assert [
        bitmaps_df.filter(range_filter).count()
        for range_filter in _build_range_filters(bitmaps_df, per_broadcast=2)
    ] == [2, 2, 1]
    remaining_df = drop_rows_by_address(
        addressed_df,
        addressed_df.filter("row.id % 4096 NOT IN (0, 4095)"),
        per_broadcast=2,
    )
    assert collect_sorted_tuples(unpack_row(remaining_df)) == [
        (4096 * block + offset,) for block in range(5) for offset in (0, 4095)
    ]


def test_row_addressing_skips_materialization_only_for_simple_scans(spark):
    scan_df = stored(spark.range(5))
    assert (
        with_row_address(
            scan_df.filter("id > 0").withColumn("twice", F.col("id") * 2)
        ).inputFiles()
        == scan_df.inputFiles()
    )
    exploded_df = with_row_address(
        scan_df.withColumn("copy", F.explode(F.lit([1, 2, 3])))
    )
    assert exploded_df.select("file", "position").distinct().count() == 15


def test_running_aggregates_span_blocks_of_skewed_group(spark):
    rows = [
        ("hot" if number % 10 else f"cold{number % 7}", number)
        for number in range(3000)
    ]
    ordering = GroupOrdering(["name"], [F.desc("number")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks_df = ordering.in_blocks(
            spark.createDataFrame(rows, "name string, number long")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert blocks_df.filter("name = 'hot'").select("block").distinct().count() > 1

    expected, sums, minimums = [], Counter(), {}
    for name, number in reversed(rows):
        expected.append((number, sums[name], minimums.get(name)))
        sums[name], minimums[name] = sums[name] + number, number
    for add_aggregates in (ordering.before, ordering.within):
        aggregates_df = add_aggregates(
            blocks_df, total=running_sum("number"), least=running_min("number")
        )
        assert collect_sorted_tuples(
            aggregates_df.select("number", "total", "least")
        ) == sorted(expected)


def test_relabel_join_distributes_hub_edges_across_tasks(spark):
    star_edges_df = spark.range(1, 4001).selectExpr("0L AS node", "id AS other")
    hubs_df = components._find_hubs(
        components._find_merge_targets(star_edges_df, seed=0), links_per_task=100
    )
    assert collect_sorted_tuples(hubs_df) == [(0, 40)]
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        relabeled_df = components._relabel_nodes(
            star_edges_df, "node", spark.sql("SELECT 0L, -7L"), hubs_df
        )
        partition_counts = (
            relabeled_df.groupBy("node", F.spark_partition_id()).count().collect()
        )
    assert {row["node"] for row in partition_counts} == {-7} and sum(
        row["count"] for row in partition_counts
    ) == 4000
    assert max(row["count"] for row in partition_counts) < 4000 / 3


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 20])
def test_connected_components_of_long_chain_and_hub(spark, links_per_task):
    chain = random.Random(0).sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(-1, -number) for number in range(2, 500)],
        (5000, 5000),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "node long, other long"), links_per_task
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        list(range(-499, 0)),
        sorted(chain),
    ]
