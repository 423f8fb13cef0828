"""Utilities for splitting Arrow text batches into chunks that can be tokenized independently."""

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The bytes that can begin a whitespace character in UTF-8: the ASCII controls and space, and the
# lead bytes of U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``, concatenated."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def iter_slices(batches: Iterable[pa.Array], max_size: int) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_size`` bytes or list elements. An oversized value gets its own slice."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        offsets = sizes_to_offsets(length_fn(batch).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            )
            yield batch[start:end]
            start = end


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts before every space that is followed by a non-whitespace character.

    Common pre-tokenizers always split there regardless of the preceding text, so each word can be
    tokenized independently, and repeated words only need to be tokenized once.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    content = np.frombuffer(data, np.uint8)

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
        content[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    ).dictionary_encode()
    # Arrow's pool would otherwise retain the hash table's memory, leaving it unavailable to the tokenizer.
    pa.default_memory_pool().release_unused()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
