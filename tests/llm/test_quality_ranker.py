import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rooftally.llm.bradley_terry import L2_PENALTY
from rooftally.llm.quality_ranker import (
    BUCKET_SPREAD,
    drop_low_quality,
    fit_to_labels,
    fit_to_preferences,
    quantile_cutoff,
    rank_documents,
)
from rooftally.llm.queries import quality_scores, fit_standard_ranker
from rooftally.llm.text_features import (
    BUCKETS,
    SHAPE_FEATURES,
    backwards,
    extract_features,
    scrambled,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    collect_sorted_tuples,
    write_corpus,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_corrupted_text(seed: int, corruption_rate: float) -> str:
    """Generate synthetic prose, deliberately corrupting each word with probability `corruption_rate`."""
    rng = random.Random(seed)
    return " ".join(
        word + "###" * (rng.random() < corruption_rate)
        for word in prose(seed, 300).split(" ")
    )


def plain_features(text: bytes) -> list[float]:
    """Compute the feature vector of a text in pure Python, as a reference for `extract_features`."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    multiplier = 0x9E3779B9
    features = [
        math.log(1 + len(words)),
        (1 + len(words)) ** -0.5,
        math.log(1 + len(b"".join(words)) / (len(words) or 1)),
    ]
    features += [sum(len(word) < 4 for word in words) / (len(words) or 1)]
    for items in (
        words,
        [tuple(words[i : i + 3]) for i in range(len(words) - 2)],
        lines,
    ):
        features += [
            sum(count - 1 for count in Counter(items).values()) / (len(items) or 1)
        ]
    features += [
        sum(
            count / len(text) * math.log2(len(text) / count)
            for count in Counter(text).values()
        )
    ]
    char_classes = [
        rb"A-Z",
        rb"0-9",
        rb"\n",
        rb".,;:'\"()\-",
        rb"!?",
        rb"#$%&*+/<=>@\[\\\]^_`{|}~",
        rb"\xC0-\xFF",
    ]
    features += [
        len(re.findall(b"[%s]" % char_class, text)) / (len(text) or 1)
        for char_class in char_classes
    ]

    lowercased = text.lower()
    word_hashes = [zlib.crc32(word.lower()) for word in words]
    trigrams = [
        int.from_bytes(lowercased[i : i + 3], "big") for i in range(len(text) - 2)
    ]
    bigram_hashes = [
        first * multiplier ^ second
        for first, second in zip(word_hashes, word_hashes[1:])
    ]
    for codes in (trigrams, word_hashes + bigram_hashes):
        counts = Counter(code * multiplier % 2**32 * BUCKETS // 2**32 for code in codes)
        l2_norm = math.hypot(*counts.values()) or 1
        features += [counts[bucket] / l2_norm for bucket in range(BUCKETS)]
    return features


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], make_corrupted_text(0, 0.3)],
    ids=range(len(EDGE_CASE_TEXTS)),
)
def test_features_match_reference_and_augmentations_preserve_structure(text):
    text = text.encode()
    assert extract_features(text) == pytest.approx(plain_features(text))
    assert backwards(backwards(text)) == text
    assert [sorted(word) for word in scrambled(text).split()] == [
        sorted(word) for word in text.split()
    ]


def fit_reference_model(inputs: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression in dual form, treating every row as a positive example."""
    kernel = inputs @ inputs.T
    dual_coefs = np.zeros(len(inputs))
    for _ in range(80):
        residuals = (1 - np.tanh(kernel @ dual_coefs / 2)) / 2
        jacobian = (residuals * (1 - residuals))[
            :, None
        ] * kernel + L2_PENALTY * np.eye(len(dual_coefs))
        dual_coefs += np.linalg.solve(jacobian, residuals - L2_PENALTY * dual_coefs) / 2
    return dual_coefs @ inputs


def test_scores_match_reference_model_fit_on_pairwise_differences(spark):
    texts = [make_corrupted_text(n, n % 7 / 40)[:400].encode() for n in range(24)]
    labels = [int(n % 7 < 2) for n in range(14)]
    docs_df = spark.createDataFrame(
        [(n, text.decode()) for n, text in enumerate(texts)], "doc_id long, text string"
    )
    ranker = fit_to_labels(
        docs_df,
        spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int"),
    )

    transforms_by_label = [
        [("bad", bytes)],
        [("good", bytes), ("garbled", backwards), ("garbled", scrambled)],
    ]
    examples = [
        (category, plain_features(transform(text)))
        for text, label in zip(texts, labels)
        for category, transform in transforms_by_label[label]
    ]
    categories, features = map(np.array, zip(*examples))
    feature_scales = np.maximum(features.std(axis=0), 0.01)
    feature_scales[len(SHAPE_FEATURES) :] = BUCKET_SPREAD
    expected = 1
    positives = np.flatnonzero(categories == "good")
    for negatives in (
        np.flatnonzero(categories == "bad"),
        np.flatnonzero(categories == "garbled"),
    ):
        paired_negatives = np.random.default_rng(0).permutation(np.tile(negatives, 4))
        weights = (
            fit_reference_model(
                (
                    features[np.resize(positives, len(paired_negatives))]
                    - features[paired_negatives]
                )
                / feature_scales
            )
            / feature_scales
        )
        mean_score = (features[[*positives, *negatives]] @ weights).mean()
        signed_indices = [(i, 1) for i in positives] + [(i, -1) for i in negatives]
        slope, intercept = fit_reference_model(
            np.array(
                [
                    [sign * (features[i] @ weights - mean_score), sign]
                    for i, sign in signed_indices
                ]
            )
        )
        expected /= 1 + np.exp(
            -slope * (np.array([*map(plain_features, texts)]) @ weights - mean_score)
            - intercept
        )
    assert [
        score for _, score, _ in collect_sorted_tuples(rank_documents(docs_df, ranker))
    ] == pytest.approx(expected, abs=0.02)


def test_reversed_and_scrambled_texts_rank_below_originals_and_are_rejected(
    spark, sample_dir
):
    positive_ids = {
        row["doc_id"]
        for row in read_rows(sample_dir, "labels")
        if row["quality"] and is_held_out(row["doc_id"])
    }
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in positive_ids
    ]
    rng = random.Random(0)
    # Deliberately corrupt copies of held-out texts, which the model was not trained on.
    scrambled_texts = [
        re.sub(r"\w+", lambda match: "".join(rng.sample(match[0], len(match[0]))), text)
        for text in texts
    ]
    docs_df = spark.createDataFrame(
        [
            (text, text[::-1], scrambled_text)
            for text, scrambled_text in zip(texts, scrambled_texts)
        ]
    )
    scores = np.array(
        docs_df.select(
            *map(fit_standard_ranker(spark, sample_dir).score, docs_df.columns)
        ).collect()
    )
    assert (scores[:, 1:] < scores[:, :1]).mean(axis=0).min() > 0.99
    assert (scores[:, 0] >= 0.3).mean() > 0.97 and (scores[:, 1:] < 0.3).mean(
        axis=0
    ).min() > 0.9


def test_every_document_gets_a_consistent_score(spark, corpus_dir):
    rows = collect_sorted_tuples(quality_scores(spark, corpus_dir))
    assert [row[0] for row in rows] == sorted(
        row["doc_id"] for row in read_rows(corpus_dir, "documents")
    )
    for doc_id, held_out, score, predicted, _ in rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )


def test_predicts_held_out_labels_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    labeled_rows = [
        row
        for row in quality_scores(spark, data_dir).filter("held_out").collect()
        if row["doc_id"] in labels
    ]
    for label in (0, 1):
        rows = [row for row in labeled_rows if labels[row["doc_id"]] == label]
        assert sum(
            row["predicted"] == row["kept"] == label for row in rows
        ) > 0.97 * len(rows)


def test_held_out_labels_languages_and_sources_do_not_leak_into_model(
    spark, sample_dir, tmp_path
):
    labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in read_rows(sample_dir, "labels")
    ]
    documents = [
        row | {"lang": None, "source": "x"}
        for row in read_rows(sample_dir, "documents")
    ]
    modified_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    assert fit_standard_ranker(spark, modified_dir) == fit_standard_ranker(
        spark, sample_dir
    )


def test_model_fit_on_pairwise_preferences_ranks_unseen_documents(spark):
    docs_df = spark.createDataFrame(
        [(n, make_corrupted_text(n, n % 5 / 5)) for n in range(150)],
        "doc_id long, text string",
    )
    rng = random.Random(0)
    pairs = [
        sorted(rng.sample(range(100), 2), key=lambda n: n % 5 + rng.gauss(0, 1))
        for _ in range(900)
    ]
    pairs = spark.createDataFrame(
        [*pairs, [None, 1], [1, 999]], "winner long, loser long"
    )
    ranker = fit_to_preferences(docs_df, pairs, max_pairs=600)
    ranked_rows = collect_sorted_tuples(
        rank_documents(docs_df.filter("doc_id >= 100"), ranker, quantile=0.2)
    )

    concordant = [
        score > other_score
        for doc_id, score, _ in ranked_rows
        for other_id, other_score, _ in ranked_rows
        if doc_id % 5 < other_id % 5
    ]
    assert sum(concordant) > 0.95 * len(concordant)
    assert [
        is_kept for _, _, is_kept in sorted(ranked_rows, key=lambda row: row[1])
    ] == [False] * 10 + [True] * 40


@pytest.mark.parametrize(
    ("quantile", "cutoff"),
    [(0, 0.0), (0.2, 0.5), (0.59, 0.5), (0.6, 1.0), (1, math.inf), (None, 0.5)],
)
def test_quantile_cutoff_is_exact_and_does_not_split_ties(spark, quantile, cutoff):
    scores_df = spark.range(10).selectExpr("double((id + 2) div 4 / 2) AS score")
    assert quantile_cutoff(scores_df, quantile) == cutoff


def test_handles_nulls_duplicate_rows_column_name_collisions_and_clean_corpus(spark):
    rows = [(n, make_corrupted_text(n, n % 2)) for n in range(40)] + [
        (None, prose(50)),
        (0, make_corrupted_text(0, 0)),
        (2, make_corrupted_text(51, 1)),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS score", "2 AS id"
    )
    label_rows = [(n, 1 - n % 2) for n in range(3, 40)] + [
        (3, 1),
        (4, 1),
        (None, 0),
        (0, None),
        (77, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")

    ranker = fit_to_labels(docs_df, labels_df)
    clean_df = docs_df.filter("text NOT LIKE '%#%'")
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, ranker)
    ) == collect_sorted_tuples(clean_df)
    assert drop_low_quality(clean_df, ranker).count() == clean_df.count()
    assert drop_low_quality(
        docs_df, fit_to_labels(docs_df, labels_df.filter("quality = 0"))
    ).count() == len(rows)
