"""Quality classifier trained on pairwise comparisons with the Bradley-Terry (1952) model.

A document's logit is a weighted sum of its text features. One document is preferred to another with
probability ``sigmoid(logit difference)``, so fitting the weights is a logistic regression on feature
differences. The corpus is then filtered at a score quantile.

Labels rarely cover gibberish that looks like prose, so a second, coherence model is trained the same
way to prefer good texts over reversed and scrambled copies. The final score is the product of the two
probabilities, so a high value for one cannot offset a low value for the other. A language with no
positive examples also looks like gibberish, so label some documents in every target language.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.bradley_terry import fit_platt_scaling, fit_weights
from rooftally.llm.columns import text_of, uniform
from rooftally.llm.rows import (
    ADDRESS_COLUMNS,
    with_row_address,
    pack_row,
    drop_rows_by_address,
    unpack_row,
)
from rooftally.llm.running import GroupOrdering, running_sum
from rooftally.llm.text_features import (
    BUCKETS,
    N_FEATURES,
    SHAPE_FEATURES,
    backwards,
    extract_features,
    scrambled,
)
from rooftally.sources.scratch import materialize

# Maximum number of labelled documents or preference pairs used for training.
MAX_EXAMPLES = 20_000

# Limits on which documents also get corrupted copies. Shorter texts would be too similar to their copies.
MAX_CORRUPTED_EXAMPLES = 1_500
MIN_CORRUPTED_BYTES = 200

# Number of opposite-label documents that each labelled document is paired with.
_PAIRS_PER_EXAMPLE = 4

# Text transforms, indexed by the ``form`` column. Index 0 is the identity.
_TEXT_TRANSFORMS = [bytes, backwards, scrambled]

# Divisor for bucket counts. There are many buckets, so they need stronger regularization than shape features.
BUCKET_SPREAD = 3

# Binary layout used to collect an example's features to the driver.
_PACKED_FEATURES_DTYPE = np.dtype(
    [("shape", np.float32, len(SHAPE_FEATURES)), ("buckets", np.float16, 2 * BUCKETS)]
)


class Criterion(NamedTuple):
    """Logistic model that a text passes with probability ``sigmoid(weights @ extract_features(text) + offset)``."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    offset: float = 0.0


@dataclass(frozen=True)
class Ranker:
    """Quality model that scores a text by its probability of passing all criteria."""

    criteria: tuple[Criterion, ...]

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null text is treated as empty."""
        weights, offsets = map(np.array, zip(*self.criteria))

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            text_logits = (
                weights @ extract_features(text.as_py()) + offsets for text in texts
            )
            return pa.array(
                [math.exp(-np.logaddexp(0, -logits).sum()) for logits in text_logits],
                pa.float64(),
            )

        return score_texts(text_of(text).cast("binary"))


class _Examples(NamedTuple):
    """Training examples sorted by ID and form, with features centred and scaled by ``spread``."""

    ids: list
    forms: np.ndarray
    is_good: np.ndarray
    features: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Examples":
        order = pc.sort_indices(table, [("id", "ascending"), ("form", "ascending")])
        features = np.empty((len(table), N_FEATURES), np.float32)
        for index, packed in zip(np.argsort(order), table["features"]):
            features[index] = np.concatenate(
                np.frombuffer(packed.as_buffer(), _PACKED_FEATURES_DTYPE).item()
            )
        mean = np.zeros(N_FEATURES)
        spread = np.full(N_FEATURES, BUCKET_SPREAD, float)
        shape_cols = slice(len(SHAPE_FEATURES))
        if len(table):
            mean, spread[shape_cols] = features.mean(axis=0, dtype=float), np.maximum(
                features[:, shape_cols].std(axis=0), 1e-2
            )
        features -= mean
        features /= spread
        ids, forms, is_good = (
            table.select(["id", "form", "is_good"]).take(order).columns
        )
        return cls(
            ids.to_pylist(),
            forms.to_numpy(),
            is_good.to_numpy(),
            features,
            mean,
            spread,
        )

    def strengths(self, weights: np.ndarray) -> np.ndarray:
        return (self.features @ weights.astype(np.float32)).astype(float)

    def criterion(self, weights: np.ndarray, intercept: float) -> Criterion:
        weights = weights / self.spread
        return Criterion(
            tuple(weights.tolist()), float(intercept - weights @ self.mean)
        )

    def telling(self, positives: np.ndarray, negatives: np.ndarray) -> Criterion:
        """Fit a criterion that separates positive from negative rows, pairing each with a few of the other class."""
        permute = np.random.default_rng(0).permutation
        n_pairs = _PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
        weights = fit_weights(
            self.features,
            np.resize(positives, n_pairs),
            permute(np.resize(negatives, n_pairs)),
        )
        indices = np.append(positives, negatives)
        scale, intercept = fit_platt_scaling(
            self.strengths(weights)[indices], np.arange(len(indices)) < len(positives)
        )
        return self.criterion(scale * weights, intercept)

    def sense(self) -> list[Criterion]:
        """Fit the coherence criterion on good versus corrupted texts. Return an empty list if none are corrupted."""
        positives = np.flatnonzero(self.is_good & (self.forms == 0))
        corrupted = np.flatnonzero(self.forms)
        return [self.telling(positives, corrupted)] if len(corrupted) else []


def fit_to_preferences(
    docs: DataFrame,
    pairs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_pairs: int = MAX_EXAMPLES,
) -> Ranker:
    """Fit a ranker on a sample of at most ``max_pairs`` document ID pairs from ``pairs(winner, loser)``.

    The score is the probability that a text is coherent and is preferred to the average compared document.
    Coherence is learned from documents that win most of their comparisons. Pairs that reference a missing
    document are skipped, and duplicate pairs count once. With no pairs, every score is 0.5.
    """
    pairs = _sample_by_hash(
        pairs.select("winner", "loser").dropna().distinct(), max_pairs
    )
    sides = pairs.select(F.posexplode(F.array("winner", "loser")).alias("side", "id"))
    examples = _collect_examples(
        docs,
        sides.groupBy("id").agg(F.expr("avg(side) < 0.5 AS is_good")),
        doc_id,
        text,
    )
    index_by_id = {
        examples.ids[index]: index for index in np.flatnonzero(examples.forms == 0)
    }
    id_pairs = zip(*pairs.toArrow().to_pydict().values())
    index_pairs = sorted(
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in id_pairs
        if winner in index_by_id and loser in index_by_id
    )
    if not index_pairs:
        return Ranker((Criterion(),))
    weights = fit_weights(examples.features, *np.array(index_pairs).T)
    mean_logit = examples.strengths(weights)[examples.forms == 0].mean()
    return Ranker((examples.criterion(weights, -mean_logit), *examples.sense()))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> Ranker:
    """Fit a ranker on binary labels, where a document labelled 1 is preferred to one labelled 0.

    At most ``max_examples`` labelled documents are sampled by hash, and each is paired with a few of
    the opposite label. The logits are then calibrated with Platt scaling (Platt, 1999), which preserves
    their order and makes the score the probability of label 1. Scores depend only on the text.

    Null labels, conflicting labels and labels without a document are skipped. If fewer than two
    classes remain, no pairs can be formed and all documents get the same score.
    """
    id_labels = labels.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).alias("label")
    )
    consensus = id_labels.groupBy("id").agg(
        F.expr("min(label) = max(label) AS agree"), F.expr("min(label) = 1 AS is_good")
    )
    examples = _collect_examples(
        docs,
        _sample_by_hash(consensus.filter("agree").drop("agree"), max_examples),
        doc_id,
        text,
    )
    positives = np.flatnonzero(examples.is_good & (examples.forms == 0))
    negatives = np.flatnonzero(~examples.is_good)
    if not len(positives) or not len(negatives):
        return Ranker(
            (Criterion(offset=math.log((len(positives) + 1) / (len(negatives) + 1))),)
        )
    return Ranker((examples.telling(positives, negatives), *examples.sense()))


def quantile_cutoff(scores: DataFrame, quantile: float | None = None) -> float:
    """Return the exact score threshold below which the lowest ``quantile`` of ``scores(score)`` falls.

    The quantile defaults to the fraction of bad documents predicted by the scores themselves, so a
    clean corpus loses almost nothing. Documents that tie with the cutoff do not count as below it.
    """
    score_counts = materialize(scores.groupBy("score").agg(F.count("*").alias("docs")))
    n_docs, expected_bad = score_counts.agg(
        F.sum("docs"), F.expr("sum(docs * decimal(round((1 - score) * 1e9)))")
    ).first()
    if not n_docs:
        return 0.0
    n_rejected = (
        int(expected_bad) // 10**9
        if quantile is None
        else math.floor(round(quantile * n_docs, 6))
    )
    ordering = GroupOrdering([], ["score"])
    ranked = ordering.before(
        ordering.in_blocks(score_counts), below=running_sum("docs")
    )
    cutoff = (
        ranked.filter(F.col("below") + F.col("docs") > n_rejected)
        .agg(F.min("score"))
        .first()[0]
    )
    return math.inf if cutoff is None else cutoff


def rank_documents(
    docs: DataFrame,
    ranker: Ranker,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    quantile: float | None = None,
) -> DataFrame:
    """Return ``(doc_id, score, kept)`` for every row, with ``kept`` false below :func:`quantile_cutoff`.

    Scores depend only on the text, so rows with a null ID are scored too. Duplicate rows all count towards
    the quantile and get the same result. Other columns are dropped, and empty input gives empty output.
    """
    scores = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), ranker.score(text).alias("score"))
    )
    return scores.withColumn(
        "kept", F.col("score") >= quantile_cutoff(scores, quantile)
    )


def drop_low_quality(
    docs: DataFrame,
    ranker: Ranker,
    *,
    text: str = "text",
    quantile: float | None = None,
) -> DataFrame:
    """Return the rows that :func:`rank_documents` keeps, unchanged. Texts are scored once and never shuffled.

    No ID column is required, and duplicate rows are kept or dropped together.
    """
    rows = with_row_address(docs)
    scores = materialize(
        rows.select(*ADDRESS_COLUMNS, ranker.score(F.col("row")[text]).alias("score"))
    )
    return unpack_row(
        drop_rows_by_address(
            rows, scores.filter(F.col("score") < quantile_cutoff(scores, quantile))
        )
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the smallest hashes. A pre-filter avoids sorting most of the rest."""
    df = materialize(df)
    sample_key = uniform(0, *df.columns)
    fraction = (2 * max_rows + 100) / max(1, df.count())
    return materialize(
        df.filter(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def _collect_examples(
    docs: DataFrame, sample: DataFrame, doc_id: str, text: str
) -> _Examples:
    """Collect features for the rows of a bounded ``sample(id, is_good)`` that match a document, at 2 KB each."""

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array, forms: pa.Array) -> pa.Array:
        vectors = (
            extract_features(_TEXT_TRANSFORMS[form.as_py()](content.as_py()))
            for content, form in zip(texts, forms)
        )
        packed = (
            np.array(
                tuple(np.split(values, [len(SHAPE_FEATURES)])), _PACKED_FEATURES_DTYPE
            )
            for values in vectors
        )
        return pa.array([values.tobytes() for values in packed], pa.binary())

    to_corrupt = (
        sample.filter("is_good")
        .orderBy(uniform(1, "id"), "id")
        .limit(MAX_CORRUPTED_EXAMPLES)
    )
    corrupted = to_corrupt.withColumn(
        "form", F.explode(F.lit(list(range(1, len(_TEXT_TRANSFORMS)))))
    )
    example_keys = sample.withColumn("form", F.lit(0)).union(corrupted)
    matched = pack_row(docs, F.col(doc_id).alias("id")).join(
        F.broadcast(example_keys), "id"
    )
    content = text_of(F.col("row")[text]).cast("binary")
    matched = matched.filter(
        (F.col("form") == 0) | (F.octet_length(content) >= MIN_CORRUPTED_BYTES)
    )
    with_features = matched.withColumn("features", encode_features(content, "form"))
    deduplicated = with_features.groupBy(example_keys.columns).agg(
        F.min("features").alias("features")
    )
    return _Examples.of(
        deduplicated.toArrow().sort_by([("id", "ascending"), ("form", "ascending")])
    )
