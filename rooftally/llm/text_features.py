"""Feature extraction for the quality ranker: text shape statistics and hashed byte and word n-grams."""

import math
import string
import zlib

import numpy as np

# Character classes, defined by their UTF-8 bytes. Non-ASCII characters are counted by their lead byte.
_CHAR_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_CHAR_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in _CHAR_CLASSES.values()
    ],
    float,
)

SHAPE_FEATURES = [
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "byte_entropy",
    *_CHAR_CLASSES,
]

# Feature hashing uses two sets of ``BUCKETS`` buckets: one for byte trigrams, one for word unigrams and bigrams.
_BUCKET_BITS = 9
BUCKETS = 1 << _BUCKET_BITS
N_FEATURES = len(SHAPE_FEATURES) + 2 * BUCKETS

# Odd multiplier for Fibonacci hashing: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def extract_features(text: bytes) -> np.ndarray:
    """Return the :data:`SHAPE_FEATURES` of the full text, followed by two L2-normalized n-gram count vectors."""
    lowercased = text.lower()
    byte_values = np.frombuffer(lowercased, np.uint8).astype(np.uint32)
    word_hashes = np.fromiter(map(zlib.crc32, lowercased.split()), np.uint32)
    byte_trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    bigram_hashes = word_hashes[:-1] * _HASH_MULTIPLIER ^ word_hashes[1:]
    return np.concatenate(
        [
            _extract_shape_features(text),
            _normalized_bucket_counts(byte_trigrams),
            _normalized_bucket_counts(np.concatenate([word_hashes, bigram_hashes])),
        ]
    )


def backwards(text: bytes) -> bytes:
    """Reverse the characters of a text, preserving its shape features but not its meaning."""
    return text.decode(errors="replace")[::-1].encode()


def scrambled(text: bytes) -> bytes:
    """Shuffle the characters within each word. The shuffle is seeded by the text, so it is deterministic."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    is_space = code_points <= ord(" ")
    random_keys = np.random.default_rng(zlib.crc32(text)).random(len(code_points))
    order = np.argsort(2 * np.cumsum(is_space) - is_space + random_keys)
    return code_points[order].tobytes().decode("utf-32-le").encode()


def _normalized_bucket_counts(ngram_codes: np.ndarray) -> np.ndarray:
    counts = np.bincount(
        ngram_codes * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS, minlength=BUCKETS
    ).astype(float)
    return counts / max(1.0, math.sqrt(counts @ counts))


def _extract_shape_features(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]

    def duplicate_ratio(items, count: int) -> float:
        return 1 - len(set(items)) / count if count > 0 else 0.0

    return [
        math.log1p(len(words)),
        1 / math.sqrt(1 + len(words)),
        math.log1p(word_lengths.sum() / max(1, len(words))),
        np.count_nonzero(word_lengths <= 3) / max(1, len(words)),
        duplicate_ratio(words, len(words)),
        duplicate_ratio(zip(words, words[1:], words[2:]), len(words) - 2),
        duplicate_ratio(lines, len(lines)),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        *(_CHAR_CLASS_MASKS @ byte_freqs),
    ]
