"""Find periodic runs using the dictionary of basic factors (Karp, Miller and Rosenberg, 1972).

A *basic factor* is a substring whose length is a power of two. Level ``k`` of the dictionary assigns
an ID to each distinct factor of length ``2**k``, derived from pairs of IDs in the previous level. A
factor that occurs once cannot be part of a repeat and gets no ID, so typical prose needs few levels.
"""

from typing import NamedTuple

import numpy as np

_UNIQUE = -1


class PeriodicRuns(NamedTuple):
    """Maximal periodic substrings, sorted by start and then period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def find_runs(symbols: np.ndarray, min_length: int = 2) -> PeriodicRuns:
    """Return all maximal runs that span at least two periods and at least ``min_length`` symbols.

    Multiple sequences can be searched at once by concatenating them, provided they share no symbols.
    """
    levels = []
    candidates = [np.empty((2, 0), np.int64)]
    positions, keys = np.arange(len(symbols)), symbols
    while len(positions):
        width = 1 << len(levels)
        positions, factor_ids = _find_repeated_keys(positions, keys)
        # The last entry is a sentinel for the positions just before and just after the sequence.
        level = np.full(len(symbols) + 1, _UNIQUE, np.int32)
        level[positions] = factor_ids
        levels.append(level)

        level_candidates = _find_candidate_periods(positions, factor_ids, width)
        preceding = level_candidates[0] - 1
        candidates.append(
            level_candidates[
                :,
                ~_factors_match(levels[0], preceding, preceding + level_candidates[1]),
            ]
        )

        next_ids = level[positions + width]
        can_extend = next_ids != _UNIQUE
        positions = positions[can_extend]
        keys = factor_ids[can_extend] * len(symbols) + next_ids[can_extend]

    starts, periods = np.hstack(candidates)
    lengths = periods + _common_prefix_length(levels, starts, starts + periods)
    runs = np.stack([starts, lengths, periods])[
        :, lengths >= np.maximum(min_length, 2 * periods)
    ]
    return _deduplicate_runs(runs)


def _find_repeated_keys(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of repeated keys and their key IDs, preserving the order within each key."""
    order = np.argsort(keys, kind="stable")
    is_first = np.diff(keys[order], prepend=-1, append=-1) != 0
    is_repeated = ~(is_first[:-1] & is_first[1:])
    return positions[order[is_repeated]], np.cumsum(is_first[:-1][is_repeated]) - 1


def _find_candidate_periods(
    positions: np.ndarray, factor_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return candidate starts and periods covering all runs with a period in ``[width, 2 * width)``.

    The first factor of such a run occurs again one period later. Occurrences that overlap by half or
    more form an arithmetic progression, so only a few progressions are in range. Within a progression,
    the distance is a multiple of a shorter period. Across two, either the later occurrence starts its
    progression, or both progressions end at the same distance from their occurrence. That leaves two
    candidate periods per progression.
    """
    is_start = (np.diff(factor_ids, prepend=-1) != 0) | (
        2 * np.diff(positions, prepend=0) > width
    )
    current = np.cumsum(is_start) - 1
    starts = np.append(positions[is_start], 0)
    ends = positions[np.roll(is_start, -1)]
    factors = np.append(factor_ids[is_start], _UNIQUE)

    candidates = [np.empty((2, 0), np.int64)]
    later = current + 1
    while len(positions):
        in_range = (factors[later] == factors[current]) & (
            starts[later] - positions < 2 * width
        )
        positions = positions[in_range]
        current = current[in_range]
        later = later[in_range]
        for periods in (starts[later] - positions, ends[later] - ends[current]):
            candidates.append(
                np.stack([positions, periods])[
                    :, (width <= periods) & (periods < 2 * width)
                ]
            )
        later = later + 1
    return np.hstack(candidates)


def _factors_match(
    level: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (level[left] == level[right]) & (level[left] != _UNIQUE)


def _common_prefix_length(
    levels: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, in one step per level."""
    lengths = np.zeros(len(left), np.int64)
    for power, level in reversed(list(enumerate(levels))):
        lengths += (
            _factors_match(level, left + lengths, right + lengths).astype(np.int64)
            << power
        )
    return lengths


def _deduplicate_runs(runs: np.ndarray) -> PeriodicRuns:
    """Keep the shortest period per span, as a run may be found twice or at multiples of its period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, lengths, periods = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    order = np.lexsort([periods, starts])
    return PeriodicRuns(starts[order], lengths[order], periods[order])
