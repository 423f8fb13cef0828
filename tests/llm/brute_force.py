"""Brute-force reference implementations of operators, shared across test modules."""

import hashlib


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every periodic run.

    A run spans at least two periods and its first period contains an index that is a multiple of
    the period, so only those indices need to be checked.
    """
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        end = 0
        for i in range(0, len(words) - period, period):
            if i < end or words[i] != words[i + period]:
                continue
            start = end = i
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= min_words:
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def build_run_report_row(doc_id, words: list[str]) -> tuple:
    runs = find_periodic_runs(words)
    remaining_words = remove_runs(words, runs)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        sha256(serialized_runs),
        sha256(" ".join(remaining_words)),
        len(words),
        len(words) - len(remaining_words),
    )
