import math
import random
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

from rooftally.llm.quality_rules import (
    RULES,
    add_allowed_rejections,
    apply_cutoffs,
    calibrate_cutoffs,
    compute_quality_metrics,
)
from rooftally.llm.queries import load_duckdb_sql, read_table, rule_verdicts
from tests.llm.corpus import (
    prose,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_corpus,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_rule_ratio(row, rule: str) -> float:
    numerator, denominator = RULES[rule]
    return row[numerator] / row[denominator] if row[denominator] else 0.0


def brute_force_cutoffs(rows, labels: dict[int, int]) -> dict[tuple[str, str], float]:
    """Find the cutoff for each stratum and rule by trying every midpoint between adjacent labelled values."""
    holdout = [row for row in rows if row.doc_id in labels and not row.base_failed]
    cutoffs = {}
    strata = {row.stratum for row in holdout}
    for stratum in strata:
        bad, good = (
            [
                row
                for row in holdout
                if (row.stratum, labels[row.doc_id]) == (stratum, n)
            ]
            for n in (0, 1)
        )
        scaled_cdf = accumulate(
            math.comb(len(good), k) * 19 ** (len(good) - k)
            for k in range(len(good) // 20 + 1)
        )
        rejection_limit = sum(
            20 * len(strata) * total <= 20 ** len(good) for total in scaled_cdf
        ) // len(RULES)
        for rule in RULES:
            bad_ratios, good_ratios = (
                np.array([compute_rule_ratio(row, rule) for row in group])
                for group in (bad, good)
            )
            midpoints = [
                (low + high) / 2
                for low, high in pairwise(sorted({*bad_ratios, *good_ratios}))
            ]
            candidates = [
                threshold
                for threshold in midpoints
                if (good_ratios > threshold).sum() < rejection_limit
            ]
            gain, cutoff = max(
                (
                    (
                        (bad_ratios > threshold).sum()
                        - (good_ratios > threshold).sum(),
                        threshold,
                    )
                    for threshold in candidates
                ),
                default=(0, 0),
            )
            if gain > 0:
                cutoffs[stratum, rule] = cutoff
    return cutoffs


def test_cutoffs_and_verdicts_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    metrics_df = compute_quality_metrics(read_table(spark, data_dir, "documents"))
    cutoffs_df = calibrate_cutoffs(metrics_df, read_table(spark, data_dir, "labels"))
    rows = apply_cutoffs(metrics_df, cutoffs_df).collect()
    expected = brute_force_cutoffs(
        rows, {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    )
    assert (
        expected
        and {(row.stratum, row.rule): row.cutoff for row in cutoffs_df.collect()}
        == expected
    )
    for row in rows:
        failed_rules = [
            rule
            for rule in sorted(RULES)
            if compute_rule_ratio(row, rule)
            > expected.get((row.stratum, rule), math.inf)
        ]
        assert (row.failed_rules, row.kept) == (
            failed_rules,
            not failed_rules and not row.base_failed,
        )


def test_metrics_match_sql(spark, corpus_dir):
    rows = collect_sorted_tuples(rule_verdicts(spark, corpus_dir))
    assert [row[:7] for row in rows] == run_sql(
        corpus_dir, load_duckdb_sql("text_measures")
    )
    assert all(
        kept == (not base_failed and not failed_rules)
        for *_, base_failed, kept, failed_rules in rows
    )


def test_overlapping_repeats_match_sql(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b\n", "<|"], [8, 3, 1], k=length % 70))
        for length in range(300)
    ]
    texts += ["a " * 8, "a " * 9]
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    metrics_df = compute_quality_metrics(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert collect_sorted_tuples(metrics_df.select(METRIC_COLUMNS)) == run_sql(
        data_dir, load_duckdb_sql("text_measures")
    )


def test_binomial_bound_is_exact(spark):
    def compute_allowed_rejections(n):
        scaled_pmf = (math.comb(n, k) * 19 ** (n - k) for k in range(n // 20 + 1))
        return (
            sum(
                Fraction(total, 20**n) <= Fraction(1, 80)
                for total in accumulate(scaled_pmf)
            )
            - 1
        )

    sizes = [0, 1, 85, 86, 124, 125, 700, 6000]
    strata_df = spark.createDataFrame(
        [(str(n), n) for n in sizes], "key string, n_good long"
    )
    actual = collect_sorted_tuples(
        add_allowed_rejections(strata_df, 0.05, 0.0125).drop("key")
    )
    assert actual == [
        (n, compute_allowed_rejections(n))
        for n in sizes
        if compute_allowed_rejections(n) >= 0
    ]


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(spark):
    # Simulated metrics. Bad documents are the majority and close to the good ones, which favors a tight cutoff.
    def noisy_metric_expr(seed):
        return f"bigint(pmod(xxhash64(id, {seed}), 1000) * (1 + id % 20) * if(id % 3 = 0, 1, 1.2))"

    def simulate_metrics(start, end):
        return spark.range(start, end).selectExpr(
            "id AS doc_id",
            "nullif(id % 20, 0) AS stratum",
            "int(id % 3 = 0) AS quality",
            "false AS base_failed",
            *[f"100000L AS {name}" for name in ("n_words", "word_chars", "n_lines")],
            *[
                f"{noisy_metric_expr(seed)} AS {name}"
                for seed, name in enumerate(["n_symbols", "n_capitals", "n_dup_lines"])
            ],
        )

    holdout_df = simulate_metrics(0, 60_000)
    verdicts_df = apply_cutoffs(
        simulate_metrics(60_000, 660_000),
        calibrate_cutoffs(holdout_df, holdout_df, max_false_rejection=0.1),
    )
    false_rejections_df = (
        verdicts_df.filter("quality = 1")
        .selectExpr("stratum", "int(NOT kept) AS lost")
        .groupBy("stratum")
        .avg("lost")
    )
    rates = [rate for _, rate in false_rejections_df.collect()]
    assert len(rates) == 20 and 0.02 < min(rates) and max(rates) <= 0.1


def test_rejects_bad_documents_missed_by_base_rules_and_keeps_good_ones(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = rule_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        is_correct = [
            row["kept"] == label for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) > min_recall * len(is_correct)


def test_handles_insufficient_labels_duplicate_rows_and_column_name_collisions(spark):
    low_quality_text = prose(1).replace(" ", "## ")
    rows = [
        (1, prose(0), "en"),
        (1, prose(0), "en"),
        (2, low_quality_text, "en"),
        (None, low_quality_text, None),
        (3, None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df = docs_df.selectExpr("*", "1 AS words", "2 AS kept")
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 0), (None, 0), (3, None)], "doc_id long, quality int"
    )
    metrics_df = compute_quality_metrics(docs_df)
    verdicts_df = apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, labels_df.selectExpr("*", "1 AS stratum")),
    )
    assert collect_sorted_tuples(verdicts_df.select("doc_id", "kept")) == [
        (None, True),
        (1, True),
        (1, True),
        (2, True),
        (3, False),
    ]
