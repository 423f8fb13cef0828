import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from rooftally.llm.mixing import (
    id_or_text,
    mix,
    compute_repetition_rates,
    compute_source_sizes,
)
from rooftally.llm.queries import load_duckdb_sql, source_mix, compute_standard_rates
from tests.llm.corpus import (
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
    write_corpus,
)


def hash_to_fraction(doc_id: int) -> float:
    """Hash the seed and then the ID with XXH64, and scale the top 53 bits to [0, 1)."""
    seed_hash = xxhash.xxh64_intdigest(bytes(4), 42)
    return (
        xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed_hash)
        >> 11
    ) / 2**53


def test_targets_match_sql_and_copy_counts_match_repetition_rate(spark, corpus_dir):
    rows = collect_sorted_tuples(source_mix(spark, corpus_dir))
    expected = run_sql(corpus_dir, load_duckdb_sql("source_targets"))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx([row[3] for row in expected])
    for doc_id, size, source_size, target, sampled_size, _, copies in rows:
        rate = target / max(1, source_size)
        assert math.floor(rate) <= copies <= min(2, math.ceil(rate))
        assert copies == math.floor(rate) + (hash_to_fraction(doc_id) < rate % 1)
        assert sampled_size == size * copies


def test_skewed_source_approximates_target_regardless_of_partitioning(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(greatest(id % 6, 2)) AS source", "1 + id % 7 AS size"
    )
    rates_df = compute_standard_rates(docs_df, "size")
    mixed_df = mix(docs_df, rates_df)
    assert "hashpartitioning" not in get_executed_plan(
        mixed_df
    ) and "Python" not in get_executed_plan(mixed_df)

    source_totals = mixed_df.groupBy("source", "target").agg(F.sum("size")).collect()
    assert sum(row["target"] for row in source_totals) == pytest.approx(
        1.5 * docs_df.agg(F.sum("size")).first()[0]
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.02)
        for _, target, sampled_size in source_totals
    )
    assert mix(docs_df.repartition(5), rates_df).exceptAll(mixed_df).isEmpty()
    assert not mix(docs_df, rates_df, seed=1).exceptAll(mixed_df).isEmpty()


@pytest.mark.parametrize(
    ("budget_ratio", "targets"),
    [(1.0, [0, 20, 200, 490, 490, 0]), (9.0, [0, 20, 200, 1000, 1000, 0])],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget_ratio, targets
):
    sizes = list(zip("abcdef", [0, 10, 100, 500, 500, 90]))
    weights = list(zip("abcdee", [9.0, 50.0, 2.0, 2.0, 1.0, 1.0]))
    rates_df = compute_repetition_rates(
        spark.createDataFrame(sizes, "source string, source_size long"),
        spark.createDataFrame(weights, "source string, weight double"),
        budget_ratio,
        max_rate=2,
    )
    assert [
        target for _, _, target, _ in collect_sorted_tuples(rates_df)
    ] == pytest.approx(targets)


def test_handles_nulls_duplicate_rows_and_column_name_collisions_without_broadcast(
    spark, without_broadcasts
):
    rows = [
        (1, "a", 4, "k", "r"),
        (1, "a", 4, "k", "r"),
        (None, None, 2, "k", "r"),
        (2, None, None, None, None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, source string, size long, key string, RATE string"
    )
    sizes_df = compute_source_sizes(docs_df, "size")
    mixed_df = mix(
        docs_df,
        compute_repetition_rates(
            sizes_df, sizes_df.selectExpr("source", "source_size AS weight"), 2, 2
        ),
    )
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "size",
        "key",
        "source_size",
        "target",
        "rate",
        "copy",
    ]
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(
        row[:4] for row in rows * 2
    )


def test_source_approximates_target_when_a_third_of_ids_are_null(spark, tmp_path):
    documents = [
        {"doc_id": number if number % 3 else None, "text": f"text {number}"}
        for number in range(9000)
    ]
    totals_df = (
        source_mix(spark, write_corpus(tmp_path, documents=documents))
        .groupBy("target")
        .agg(F.sum("taken"))
    )
    assert collect_sorted_tuples(totals_df) == [
        (27_000, pytest.approx(27_000, rel=0.02))
    ]

    with_ids_df = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "'web' AS source", "1 AS size"
    )
    rates_df = compute_standard_rates(with_ids_df, "size")
    assert collect_sorted_tuples(
        mix(with_ids_df, rates_df, doc_id=id_or_text())
    ) == collect_sorted_tuples(mix(with_ids_df, rates_df))
