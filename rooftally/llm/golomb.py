"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Each delta between consecutive values is split into a unary-coded quotient and a fixed-width remainder.
For uniformly distributed values, this is within about 0.1 bits per value of the optimal size.
The encoded layout is one byte for the width, then all remainders, then all quotients.
"""

import math

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative integers sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    optimal_divisor = max(1.0, math.log(2) * int(values[-1]) / len(values))
    width = round(math.log2(optimal_divisor))

    remainders = np.empty((width, len(deltas)), np.uint8)
    for bit in range(width):
        remainders[bit] = (deltas >> bit) & 1
    quotient_ends = np.cumsum((deltas >> width) + 1)
    quotients = np.zeros(quotient_ends[-1], np.uint8)
    quotients[quotient_ends - 1] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` integers stored in ``code``."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    deltas = (np.diff(np.flatnonzero(bits[width * count :]), prepend=-1) - 1) << width
    for bit, remainders in enumerate(bits[: width * count].reshape(width, count)):
        deltas |= remainders.astype(np.int64) << bit
    return np.cumsum(deltas)
