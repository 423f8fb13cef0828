"""Exact token counting with a fast path that skips BPE merges when the result is already known.

Each vocabulary entry is first encoded on its own. A pre-token that matches an entry verified to encode
as a single token counts as 1, and only the remaining pre-tokens go through BPE merging. Vocabulary
membership alone is not sufficient, because the merge rules may not produce that entry.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sized
from functools import cache, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftally.llm.batches import sizes_to_offsets, iter_slices, split_words
from rooftally.llm.byte_bpe import load_ranks
from rooftally.llm.columns import text_of

_MAX_BATCH_BYTES = 32 << 20

# Limits for the per-task LRU cache of token counts: number of entries, and characters per cached pre-token.
_MERGE_CACHE_SIZE = 1 << 16
_MAX_CACHED_WORD_CHARS = 64

# Sample text used to check that a tokenizer encodes words independently of each other.
_PROBE_TEXT = (
    "It's  one of the 1 234 tests ,\n\n of  \t spaces  in a row , été 日本 語 . \n"
)

# SentencePiece represents a space as U+2581. Each pre-token is a word with all of its leading spaces.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MARKED_WORD = re.compile(f"{_SPACE_MARK}+[^{_SPACE_MARK}]*|[^{_SPACE_MARK}]+")

# Concatenated protobuf messages are merged on parsing. Appending these bytes to a SentencePiece model overrides
# its normalizer (field 3) to disable the character map (2), the leading space (3) and whitespace collapsing (4).
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


class VerifiedTokenizer(NamedTuple):
    """A tokenizer definition and the pre-tokens verified to encode as a single token.

    The definition is either JSON for the ``tokenizers`` library or a serialized SentencePiece model.
    """

    definition: str | bytes
    proven: frozenset[str]


@cache
def prove_whole_tokens(path: str) -> VerifiedTokenizer:
    """Load a BPE tokenizer and find the vocabulary entries that encode as a single token.

    Accepts ``.json``, ``.tiktoken`` and SentencePiece ``.model`` files. Truncation and padding are
    disabled, and ``.tiktoken`` rank files use the split pattern from ``byte_bpe``. Tokenizers that are not
    BPE, use dropout or merge across spaces are rejected, because their token counts cannot be computed by
    summing per-word counts.
    """
    file = Path(path)
    if file.suffix == ".model":
        return _verify_sentencepiece_vocab(file.read_bytes(), path)
    return _verify_vocab_entries(
        load_ranks(path) if file.suffix == ".tiktoken" else file.read_text("utf-8"),
        path,
    )


def count_tokens(text: Column | str, verified: VerifiedTokenizer) -> Column:
    """Return the number of tokens in the full text, without adding special tokens.

    A special token that appears in the text counts as one token for ``.json`` tokenizers and as ordinary
    text for other formats. Null or empty text has zero tokens, and invalid UTF-8 is replaced with U+FFFD.
    Each count is independent of other rows and columns.
    """
    counter_cls = (
        _SentencePieceCounter
        if isinstance(verified.definition, bytes)
        else _TokenCounter
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            counter_cls(verified).count, iter_slices(batches, _MAX_BATCH_BYTES)
        )

    return count_tokens_udf(F.make_valid_utf8(text_of(text)))


def _verify_vocab_entries(definition: str, path: str) -> VerifiedTokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    model = json.loads(definition)["model"]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if model["type"] != "BPE" or model["dropout"] or tokenizer.pre_tokenizer is None:
        raise ValueError(
            f"{path} is not a deterministic BPE tokenizer with a pre-tokenizer"
        )
    if any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    ):
        raise ValueError(f"{path} has added tokens that take in spaces")

    candidates = {
        entry.removesuffix(model["end_of_word_suffix"] or "")
        for entry in model["vocab"]
    }
    tokenize = tokenizer.model.tokenize
    verified = VerifiedTokenizer(
        definition,
        frozenset(
            candidate for candidate in candidates if len(tokenize(candidate)) == 1
        ),
    )
    if _TokenCounter(verified).count(pa.array([_PROBE_TEXT]))[0].as_py() != len(
        tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    ):
        raise ValueError(f"{path} does not tokenize words independently of each other")
    return verified


def _verify_sentencepiece_vocab(definition: bytes, path: str) -> VerifiedTokenizer:
    """Validate a SentencePiece model and find the pieces that encode as a single token.

    SentencePiece merges over the full text, but words are still independent if no piece spans two of them.
    """
    model = _load_sentencepiece_model(definition + _NO_NORMALIZER)
    pieces = set(model.id_to_piece(list(range(len(model)))))
    if _is_unigram(model):
        raise ValueError(f"{path} is not a BPE tokenizer")
    # Consecutive unknown characters collapse into one token, so the space marker must be in the vocabulary.
    if _SPACE_MARK not in pieces or not all(map(_MARKED_WORD.fullmatch, pieces)):
        raise ValueError(f"{path} does not tokenize words independently of each other")
    return VerifiedTokenizer(
        definition,
        frozenset(piece for piece in pieces if len(model.encode(piece)) == 1),
    )


def _load_sentencepiece_model(definition: bytes):
    """Load a serialized model. ``sentencepiece`` is imported lazily because no other format needs it."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=definition)


def _is_unigram(model) -> bool:
    """Only a unigram model can rank several encodings of a text."""
    try:
        model.nbest_encode(_PROBE_TEXT, nbest_size=2)
    except RuntimeError:
        return False
    return True


class _FastPathCounter:
    """Base counter that counts verified pre-tokens as one token and falls back to BPE merging for the rest."""

    def __init__(self, proven: frozenset[str], merge: Callable[[str], Sized]):
        self.proven, self.merge = proven, merge
        self.merged_length = lru_cache(_MERGE_CACHE_SIZE)(
            lambda pre_token: len(merge(pre_token))
        )

    def _count_pre_tokens(self, pre_tokens: Iterable[str]) -> int:
        n_tokens = 0
        for pre_token in pre_tokens:
            if pre_token in self.proven:
                n_tokens += 1
            elif len(pre_token) <= _MAX_CACHED_WORD_CHARS:
                n_tokens += self.merged_length(pre_token)
            else:
                n_tokens += len(self.merge(pre_token))
        return n_tokens


class _TokenCounter(_FastPathCounter):
    """Per-task counter that runs a tokenizer's normalization, pre-tokenization and merging as separate steps."""

    def __init__(self, verified: VerifiedTokenizer):
        self.tokenizer = Tokenizer.from_str(verified.definition)
        super().__init__(verified.proven, self.tokenizer.model.tokenize)
        self.normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        self.pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.added = {*added_tokens, *map(self.normalize, added_tokens)}

    def count(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        tokens_per_word = np.fromiter(
            (self._count_word(word.as_py()) for word in words.distinct), np.int32
        )
        return pa.array(
            np.diff(sizes_to_offsets(tokens_per_word[words.codes])[words.bounds])
        )

    def _count_word(self, word: str) -> int:
        normalized = self.normalize(word)
        for added_token in self.added:
            if added_token in word or added_token in normalized:
                return len(self.tokenizer.encode(word, add_special_tokens=False))
        return self._count_pre_tokens(
            [pre_token for pre_token, _ in self.pre_tokenize(normalized)]
        )


class _SentencePieceCounter(_FastPathCounter):
    """Per-task counter that loads a SentencePiece model twice: to normalize full texts and to encode words."""

    def __init__(self, verified: VerifiedTokenizer):
        super().__init__(
            verified.proven,
            _load_sentencepiece_model(verified.definition + _NO_NORMALIZER).encode,
        )
        self.normalize = _load_sentencepiece_model(verified.definition).normalize

    def count(self, texts: pa.Array) -> pa.Array:
        words_per_text = (
            _MARKED_WORD.findall(self.normalize(text.as_py())) for text in texts
        )
        return pa.array(map(self._count_pre_tokens, words_per_text), pa.int64())
