"""Test importance resampling against a reference implementation that hashes each feature individually."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rooftally.llm import queries
from rooftally.llm.hashed_features import Hasher, find_frequent_features
from rooftally.llm.importance import fit_importance, rank_by_importance, resample
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_nulls_first,
    get_executed_plan,
    prose,
    read_rows,
    collect_sorted_tuples,
)


def features(text: str | None, with_pairs: bool) -> list[bytes]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return words + (list(map(b" ".join, zip(words, words[1:]))) if with_pairs else [])


def reference_importance_sample(
    docs: list[dict],
    target_docs: list[dict],
    percent: int,
    with_pairs: bool,
    num_buckets: int = 10_000,
) -> list[tuple]:
    def hash_features(row):
        return [
            zlib.crc32(feature) % num_buckets
            for feature in features(row["text"], with_pairs)
        ]

    source_counts, target_counts = (
        Counter(bucket for row in table for bucket in hash_features(row))
        for table in (docs, target_docs)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    scored_rows = []
    for row in docs:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in hash_features(row)
        ]
        weight = sum(log_ratios) // max(1, len(log_ratios))
        uniform = (int(sha256(f"2024:{row['doc_id']}")[:8], 16) + 0.5) / 2**32
        scored_rows.append(
            (
                row["doc_id"],
                len(log_ratios),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
            )
        )
    eligible = sorted(
        (-scored[3], scored[0])
        for row, scored in zip(docs, scored_rows)
        if len(features(row["text"], False)) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: percent * len(eligible) // 100], start=1
        )
    }
    return sort_nulls_first((*scored, ranks.get(scored[0])) for scored in scored_rows)


def test_report_matches_reference(spark, corpus_dir):
    expected = reference_importance_sample(
        read_rows(corpus_dir, "documents"),
        read_rows(corpus_dir, "benchmark"),
        10,
        with_pairs=False,
    )
    report_df = queries.importance_draw(spark, corpus_dir)
    assert {dtype for _, dtype in report_df.dtypes} == {
        "bigint"
    } and collect_sorted_tuples(report_df) == expected
    assert "SinglePartition" not in get_executed_plan(report_df)


@pytest.mark.parametrize("head_features", [0, 50])
def test_bigram_ranking_matches_reference_regardless_of_cache_size(
    spark, corpus_dir, head_features
):
    docs_df, target_df = (
        queries.read_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    model = fit_importance(docs_df, target_df, buckets=997, head_features=head_features)
    expected = reference_importance_sample(
        read_rows(corpus_dir, "documents"),
        read_rows(corpus_dir, "benchmark"),
        35,
        True,
        997,
    )
    assert (
        collect_sorted_tuples(rank_by_importance(docs_df, model, 35).drop("n_words"))
        == expected
    )


def test_cached_and_uncached_feature_buckets_match_crc32():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(1),
        "One, two; TWO two one",
    ]
    cached_features = [b"one", b"two two", b"one two", "été".encode(), b"never seen"]
    actual = Hasher.of(1 << 20, True, cached_features).features(pa.array(texts))
    expected = [
        (i, zlib.crc32(feature) % (1 << 20))
        for i, text in enumerate(texts)
        for feature in features(text, True)
    ]
    assert sorted(zip(actual.owners.tolist(), actual.buckets.tolist())) == sorted(
        expected
    )


def test_cached_features_are_looked_up_and_uncached_bigrams_resume_from_cached_crc_state():
    hasher = Hasher.of(1 << 32, True, [b"one", b"one one"])
    hasher.states[:], hasher.pair_buckets[:] = 5, 6
    actual = hasher.features(pa.array(["one one two"]))
    assert actual.buckets.tolist() == [
        5,
        5,
        zlib.crc32(b"two"),
        6,
        zlib.crc32(b" two", 5),
    ]


def test_finds_most_frequent_features_excluding_long_ones(spark):
    text = "to be to be to be to go " + "x" * 100 + f" {'x' * 100}" * 9
    texts_df = spark.createDataFrame([(text.encode(),)] * 5, "text binary")
    assert find_frequent_features(texts_df, with_pairs=True, size=4) == [
        b"to",
        b"be",
        b"be to",
        b"to be",
    ]


def test_resampling_favours_texts_similar_to_target(spark):
    rows = [
        (n, prose(n, 60).replace("a", "z") if n % 10 else prose(n, 60))
        for n in range(1000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    target_df = spark.createDataFrame(
        [(prose(-n, 600),) for n in range(2000, 2100)], "text string"
    )
    sampled_rows = collect_sorted_tuples(
        resample(docs_df, fit_importance(docs_df, target_df, with_pairs=False), 10)
    )
    assert len(sampled_rows) == 100 and set(sampled_rows) <= set(rows)
    assert sum(doc_id % 10 == 0 for doc_id, _ in sampled_rows) > 15


def test_handles_null_ids_duplicate_rows_ties_and_column_name_collisions(spark):
    rows = [(7, prose(1))] * 4 + [
        (None, prose(2)),
        (None, prose(3)),
        (8, None),
        (9, "too short"),
    ]
    docs_df = spark.createDataFrame(rows, "key long, body string").withColumns(
        dict.fromkeys(["rank", "score", "file", "row"], F.lit("old"))
    )
    model = fit_importance(docs_df, docs_df.limit(0), text="body")
    column_names = {"doc_id": "key", "text": "body"}
    ranked_rows = rank_by_importance(docs_df, model, 100, **column_names).collect()
    assert sorted(row.rank for row in ranked_rows if row.rank) == [1, 2, 3, 4, 5, 6]
    assert (
        len({row.score - row.weight for row in ranked_rows if row.doc_id is None}) == 2
    )
    assert [
        (row.n_features, row.weight, row.rank) for row in ranked_rows if row.doc_id == 8
    ] == [(0, 0, None)]

    sampled_df = resample(docs_df.filter("key = 7"), model, 50, **column_names)
    assert (
        sampled_df.columns == docs_df.columns
        and collect_sorted_tuples(sampled_df) == [(7, prose(1), *["old"] * 4)] * 2
    )
