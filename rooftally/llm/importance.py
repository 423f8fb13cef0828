"""Select documents that resemble a target corpus, using importance resampling.

This follows Xie, Santurkar, Ma and Liang ("Data Selection for Language Models via Importance
Resampling", 2023). Both corpora are reduced to counts of hashed features. A document's weight measures
how much more likely its features are in the target, and taking the top weights after adding Gumbel noise
samples without replacement. Log ratios, weights and scores are natural logarithms in fixed point
(integer thousandths), so results do not depend on summation order.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import iter_slices
from rooftally.llm.columns import text_of
from rooftally.llm.hashed_features import (
    NUM_HEAD_FEATURES,
    Hasher,
    find_frequent_features,
)
from rooftally.llm.rows import (
    ADDRESS_COLUMNS,
    with_row_address,
    keep_rows_by_address,
    stored,
    unpack_row,
)
from rooftally.llm.running import GroupOrdering, running_sum
from rooftally.llm.word_arrays import SLICE_BYTES, slice_text_batches

BUCKETS = 10_000
MIN_WORDS = 20
SEED = 2024

# One log ratio per bucket is broadcast, so this caps the broadcast at 32 MB.
MAX_BUCKETS = 1 << 22


class ImportanceModel(NamedTuple):
    """Broadcasts of a :class:`Hasher`'s fields and of each bucket's log probability ratio (``gains``)."""

    hasher: Broadcast
    gains: Broadcast


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    *,
    text: str = "text",
    buckets: int = BUCKETS,
    with_pairs: bool = True,
    head_features: int = NUM_HEAD_FEATURES,
) -> ImportanceModel:
    """Count the features of both tables and compute each bucket's smoothed target-to-source log ratio.

    Features are words and, if ``with_pairs`` is set, bigrams. A null text has no features, duplicate
    rows are each counted, and an empty table gives a uniform distribution over the buckets.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}")
    sc = docs.sparkSession.sparkContext
    source, target = (
        df.select(text_of(text).cast("binary").alias("text")) for df in (docs, target)
    )
    head = find_frequent_features(source, with_pairs, head_features)
    # Broadcast a plain tuple: executors without this package cannot unpickle the class.
    hasher = sc.broadcast(tuple(Hasher.of(buckets, with_pairs, head)))

    source_counts, target_counts = (
        count_features_by_bucket(df, hasher).astype(float) for df in (source, target)
    )
    ratios = (
        (target_counts + 1)
        * (source_counts.sum() + buckets)
        / ((source_counts + 1) * (target_counts.sum() + buckets))
    )
    return ImportanceModel(
        hasher, sc.broadcast(np.floor(1000 * np.log(ratios)).astype(np.int64))
    )


def count_features_by_bucket(texts: DataFrame, hasher: Broadcast) -> np.ndarray:
    """Return the exact feature count of each bucket. Each task emits one partial count per non-empty bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_hasher = Hasher(*hasher.value)
        totals = np.zeros(local_hasher.buckets, np.int64)
        for batch in slice_text_batches(batches):
            totals += np.bincount(
                local_hasher.features(batch["text"]).buckets,
                minlength=local_hasher.buckets,
            )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["bucket", "features"]
        )

    counts = (
        texts.mapInArrow(count_partition, "bucket long, features long")
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    totals = np.zeros(Hasher(*hasher.value).buckets, np.int64)
    totals[counts[0].to_numpy()] = counts[1].to_numpy()
    return totals


def compute_importance_weight(text: Column | str, model: ImportanceModel) -> Column:
    """Return ``struct<n_words, n_features, weight>``. The weight is the floored mean log ratio, or 0 if no features."""
    hasher, log_ratios = model

    @F.arrow_udf("n_words long, n_features long, weight long")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, SLICE_BYTES):
            buckets, text_indices, word_counts = Hasher(*hasher.value).features(texts)
            feature_counts = np.bincount(text_indices, minlength=len(texts))
            log_ratio_sums = np.zeros(len(texts), np.int64)
            np.add.at(log_ratio_sums, text_indices, log_ratios.value[buckets])
            columns = [
                word_counts,
                feature_counts,
                log_ratio_sums // np.maximum(feature_counts, 1),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

    return compute_weights(text_of(text).cast("binary"))


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_features, weight, score, rank)`` for every row, dropping all other columns.

    The score is the weight plus deterministic noise derived from the seed and the ID. Of the rows with at
    least ``min_words`` words, the top ``percent`` percent by score (rounded down) are sampled, with ties
    broken by ascending ID. Sampled rows are ranked from 1; all other rows have a null rank.

    A null text is treated as empty. A row with a null ID derives its noise from its text and wins ties.
    Duplicate rows are each counted and get equal scores and consecutive ranks. Empty input gives empty output.
    """
    return _score_and_rank(
        with_row_address(docs), model, percent, doc_id, text, min_words, seed
    ).drop(*ADDRESS_COLUMNS)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows that :func:`rank_by_importance` samples, unchanged and without shuffling their texts."""
    rows = with_row_address(docs)
    ranked = _score_and_rank(rows, model, percent, doc_id, text, min_words, seed)
    return unpack_row(keep_rows_by_address(rows, ranked.filter("rank IS NOT NULL")))


def _score_and_rank(
    rows: DataFrame,
    model: ImportanceModel,
    percent: int,
    doc_id: str,
    text: str,
    min_words: int,
    seed: int,
) -> DataFrame:
    id_col = F.col("row")[doc_id]
    text_col = F.col("row")[text]
    noise = _gumbel_noise(seed, F.coalesce(id_col.cast("string"), text_of(text_col)))
    weighted = rows.withColumns(
        {
            "doc_id": id_col,
            "weighed": compute_importance_weight(text_col, model),
            "noise": noise,
        }
    )
    scored = stored(
        weighted.selectExpr(
            *ADDRESS_COLUMNS, "doc_id", "weighed.*", "weighed.weight + noise AS score"
        )
    )

    is_eligible = F.col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    score_order = GroupOrdering([], [F.desc("score"), "doc_id", *ADDRESS_COLUMNS])
    numbered = score_order.before(
        score_order.in_blocks(scored.filter(is_eligible)), ahead=running_sum(F.lit(1))
    )
    ranked = numbered.select(
        *scored.columns,
        F.when(F.col("ahead") < sample_size, F.col("ahead") + 1).alias("rank"),
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def _gumbel_noise(seed: int, key: Column) -> Column:
    hash_prefix = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8)
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))
