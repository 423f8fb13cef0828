"""Minimizers (Schleimer, Wilkerson and Aiken, 2003): a sample of hashes that identical windows always share.

A window's *anchor* is the minimum hash of its shorter, fixed-length word n-grams. It depends only on the
window's words, and adjacent windows usually share it. A *segment* is a maximal run of windows with the same
anchor position. Its windows are all distinct, since identical windows would be anchored at different positions.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from rooftally.llm.word_arrays import WordArrays

# The odd multiplier used in Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays holding each segment's starting word index, window count and anchor hash."""

    firsts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def segments(
    words: WordArrays, window_words: int, anchor_words: int, seed: int
) -> Segments:
    """Group the texts' windows into segments, each window in exactly one. Texts shorter than a window yield none."""
    word_ids, vocab = words.encoded()
    vocab_hashes = (
        xxhash.xxh3_64_intdigest(word, seed)
        for word in vocab.to_numpy(zero_copy_only=False)
    )
    ngram_hashes = _rolling_hashes(
        np.fromiter(vocab_hashes, np.uint64, len(vocab))[word_ids], anchor_words
    )

    is_within_text = (
        words.text_of[window_words - 1 :]
        == words.text_of[: max(0, len(words) - window_words + 1)]
    )
    window_starts = np.flatnonzero(is_within_text)
    anchor_positions = _sliding_argmin(ngram_hashes, window_words - anchor_words + 1)[
        window_starts
    ]
    segment_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    anchors = ngram_hashes[anchor_positions[segment_starts]].view(np.int64)
    return Segments(
        window_starts[segment_starts],
        np.diff(segment_starts, append=len(window_starts)),
        anchors,
    )


def _rolling_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - ngram_size + 1), np.uint64)
    for offset in range(ngram_size):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, computed by repeatedly doubling the window size."""
    min_indices = np.arange(len(values))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        min_indices = np.where(
            values[step:] < values[:-step], min_indices[step:], min_indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_size = current_size + step
    return min_indices
