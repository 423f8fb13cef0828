"""Tokenize a batch of texts into flat NumPy arrays for vectorized word-level operators."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from rooftally.llm.batches import sizes_to_offsets, iter_slices

# Lookup table of word bytes: everything except ASCII whitespace.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

# Texts are processed in slices of this many bytes, so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


class WordArrays:
    """Word offsets for a batch of texts.

    Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]`` up to ``bounds[t + 1]``.
    A word is a run of bytes for which ``word_byte_mask`` is true. Texts must not be null.
    """

    def __init__(
        self, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

        self._is_inside = word_byte_mask[self.content]
        self.starts, self.ends = _find_marked_runs(self._is_inside, self.offsets)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary as bytes."""
        words = _build_binary_array(
            self.content[self._is_inside], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return words.indices.to_numpy().astype(np.int64), words.dictionary

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each half-open range ``[start, end)`` of word indices."""
        spans = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array(
            [self.content[start:end].tobytes() for start, end in spans], pa.binary()
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of marked words, as ``start`` and ``end`` word indices within it."""
        starts, ends = _find_marked_runs(mask, self.bounds)
        text_indices = self.text_of[starts]
        spans = pa.StructArray.from_arrays(
            [edges - self.bounds[text_indices] for edges in (starts, ends)],
            ["start", "end"],
        )
        return build_list_array(spans, text_indices, len(self.counts))

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Remove the marked words and their trailing whitespace from the texts, preserving all other bytes."""
        next_starts = np.minimum(
            np.append(self.starts[1:], len(self.content)),
            self.offsets[1:][self.text_of],
        )
        keep_mask = ~build_range_mask(
            len(self.content), self.starts[drop_mask], next_starts[drop_mask]
        )
        sizes = np.diff(self.offsets) - self.totals(
            (next_starts - self.starts) * drop_mask
        )
        return _build_binary_array(
            self.content[keep_mask], sizes_to_offsets(sizes)
        ).cast(pa.binary())


def build_range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any ``[start, end)`` range."""
    order = np.argsort(starts, kind="stable")
    max_ends = np.maximum.accumulate(ends[order])
    edges = np.column_stack(
        [np.maximum(starts[order], np.append(0, max_ends)[:-1]), max_ends]
    ).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about :data:`SLICE_BYTES` of text. A longer text gets its own slice."""
    for batch in batches:
        start = 0
        for texts in iter_slices([batch[text_col]], SLICE_BYTES):
            yield batch.slice(start, len(texts))
            start += len(texts)


def build_list_array(
    items: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group items into ``num_lists`` lists. The items must be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        items,
    )


def _find_marked_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _build_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
