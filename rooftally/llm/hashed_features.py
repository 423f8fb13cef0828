"""Feature hashing of words and bigrams, with precomputed hashes for the most frequent features.

A feature's bucket is the CRC-32 of its UTF-8 bytes, modulo the number of buckets. A few frequent words
and bigrams, the *head*, make up most of any text, so their hashes are computed once and broadcast. A
word's hash is also the CRC state after that word, so a bigram's hash resumes from it without rereading
the first word. All other features, the *tail*, are hashed on the fly. Head lookups compare the words
themselves, so the contents of the head affect performance but never the bucket assignment.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.word_arrays import WordArrays, slice_text_batches

# Limits on the number and byte length of head features, which cap the head at 4 MB.
NUM_HEAD_FEATURES = 1 << 16
MAX_HEAD_FEATURE_BYTES = 64

# Word bytes are ASCII digits and letters, and every byte of a non-ASCII character.
_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_SPACE = pa.scalar(b" ", pa.large_binary())


class HashedFeatures(NamedTuple):
    """The bucket and text index (``owners``) of each feature in a batch, and the word count of each text."""

    buckets: np.ndarray
    owners: np.ndarray
    word_counts: np.ndarray


class Hasher(NamedTuple):
    """Maps features to hash buckets. A head bigram is keyed by the indices of its two words in ``words``."""

    buckets: int
    with_pairs: bool
    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, num_buckets: int, with_pairs: bool, head: Iterable[bytes]) -> "Hasher":
        """Build a hasher from ``head``, which lists frequent words and space-separated bigrams."""
        head = [feature.split(b" ") for feature in head]
        word_to_index = {
            word: index
            for index, word in enumerate(
                sorted({word for words in head for word in words})
            )
        }
        words, pairs = pa.array(list(word_to_index), pa.large_binary()), [
            words for words in head if len(words) == 2
        ]
        pair_keys = pa.array(
            [
                word_to_index[first] * len(word_to_index) + word_to_index[second]
                for first, second in pairs
            ],
            pa.int64(),
        )
        pair_buckets = np.array(
            [zlib.crc32(b" ".join(pair)) % num_buckets for pair in pairs], np.int64
        )
        return cls(
            num_buckets,
            with_pairs,
            words,
            _crc32_hashes(words),
            pair_keys,
            pair_buckets,
        )

    def features(self, texts: pa.Array) -> HashedFeatures:
        """Hash the features of ``texts``, lowercasing A to Z and splitting on non-alphanumeric ASCII."""
        words = _tokenize(texts)
        codes, vocab = words.encoded()
        head_indices = _lookup_indices(vocab, self.words)
        in_head = head_indices >= 0
        crc_states = np.empty(len(vocab), np.int64)
        crc_states[in_head] = self.states[head_indices[in_head]]
        crc_states[~in_head] = _crc32_hashes(vocab.filter(~in_head))
        word_buckets = (crc_states % self.buckets)[codes]
        if not self.with_pairs:
            return HashedFeatures(word_buckets, words.text_of, words.counts)

        text_indices, pair_codes, left_codes, right_codes = _encode_bigrams(
            words, codes, len(vocab)
        )
        pair_keys = np.where(
            in_head[left_codes] & in_head[right_codes],
            head_indices[left_codes] * len(self.words) + head_indices[right_codes],
            -1,
        )
        pair_indices = _lookup_indices(pa.array(pair_keys), self.pairs)
        in_tail = pair_indices < 0
        pair_buckets = np.empty(len(pair_indices), np.int64)
        pair_buckets[~in_tail] = self.pair_buckets[pair_indices[~in_tail]]
        suffixes = pc.binary_replace_slice(vocab, 0, 0, b" ").to_numpy(
            zero_copy_only=False
        )
        tail_hashes = map(
            zlib.crc32,
            suffixes[right_codes[in_tail]],
            crc_states[left_codes[in_tail]].tolist(),
        )
        pair_buckets[in_tail] = np.fromiter(tail_hashes, np.int64) % self.buckets
        return HashedFeatures(
            np.append(word_buckets, pair_buckets[pair_codes]),
            np.append(words.text_of, text_indices),
            words.counts,
        )


def find_frequent_features(
    texts: DataFrame, with_pairs: bool, size: int = NUM_HEAD_FEATURES
) -> list[bytes]:
    """Return the approximate top ``size`` features of the binary column ``text``, for use as the head.

    Each task scans its whole partition and emits its ``size`` most repeated features as candidates.
    The candidates with the highest total counts are collected to the driver.
    """

    def find_partition_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in slice_text_batches(batches):
            partial_counts += _count_repeated_features(batch["text"], with_pairs)
            if sum(map(len, partial_counts)) > 4 * size:
                partial_counts = [_top_k_features(partial_counts, size)]
        if partial_counts:
            yield from _top_k_features(partial_counts, size).to_batches()

    candidates = texts.mapInArrow(
        find_partition_candidates, "feature binary, times long"
    )
    counts = candidates.groupBy("feature").agg(F.sum("times").alias("times"))
    return (
        counts.orderBy(F.desc("times"), "feature")
        .limit(size)
        .toArrow()["feature"]
        .to_pylist()
    )


def _tokenize(texts: pa.Array) -> WordArrays:
    words = WordArrays(texts, _IS_WORD_BYTE)
    words.content = _LOWERCASE_TABLE[words.content]
    return words


def _encode_bigrams(
    words: WordArrays, codes: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Return each bigram's text index and code, then the left and right word codes of each distinct bigram."""
    starts = np.flatnonzero(words.text_of[1:] == words.text_of[:-1])
    pairs = pa.array(codes[starts] * vocab_size + codes[starts + 1]).dictionary_encode()
    return (
        words.text_of[starts],
        pairs.indices.to_numpy(),
        *np.divmod(pairs.dictionary.to_numpy(), vocab_size),
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _crc32_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _count_repeated_features(texts: pa.Array, with_pairs: bool) -> Iterator[pa.Table]:
    words = _tokenize(texts)
    codes, vocab = words.encoded()
    feature_counts = [(vocab, np.bincount(codes))]
    if with_pairs:
        _, pair_codes, left_codes, right_codes = _encode_bigrams(
            words, codes, len(vocab)
        )
        counts = np.bincount(pair_codes)
        pair_words = (
            vocab.take(word_codes[counts > 1])
            for word_codes in (left_codes, right_codes)
        )
        feature_counts.append(
            (pc.binary_join_element_wise(*pair_words, _SPACE), counts[counts > 1])
        )
    for features, counts in feature_counts:
        within_size_limit = (
            pc.binary_length(features).to_numpy() <= MAX_HEAD_FEATURE_BYTES
        )
        yield pa.table({"feature": features.cast(pa.binary()), "times": counts}).filter(
            within_size_limit & (counts > 1)
        )


def _top_k_features(counts: list[pa.Table], size: int) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("feature", use_threads=False)
        .aggregate([("times", "sum")])
    )
    return (
        totals.rename_columns(["feature", "times"])
        .sort_by([("times", "descending")])
        .slice(0, size)
    )
