"""Byte-level BPE encoding and decoding of text columns, using the ``tokenizers`` library.

The library operates on characters, so each byte is mapped to a printable one (Radford et al., "Language
Models are Unsupervised Multitask Learners", 2019). Decoding inverts this mapping. The functions take
a *vocabulary*, which :func:`load_ranks` builds from a rank file. They return column expressions:
each row's result depends only on its own input value, not on other rows or columns.
"""

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from rooftally.llm.batches import sizes_to_offsets, iter_slices, split_words
from rooftally.llm.columns import text_of

# Pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Limits on how much a task processes at a time, regardless of Spark's batch size.
_MAX_BATCH_BYTES = 8 << 20
_MAX_RESULT_BYTES = 1 << 19
_MAX_BATCH_IDS = 1 << 18
_MAX_BATCH_WORDS = 4096


def _build_byte_alphabet() -> str:
    """Map bytes that are printable in Latin-1 to themselves, and the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = count(0x100)
    return "".join(
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    )


_BYTE_TO_CHAR = dict(enumerate(_build_byte_alphabet()))
_CHAR_TO_BYTE = {ord(character): byte for byte, character in _BYTE_TO_CHAR.items()}


@cache
def load_ranks(path: str) -> str:
    """Load a ``.tiktoken`` file as a serialized ``tokenizers`` definition, using ranks as token IDs."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"{path} cannot encode every text: it has no token for the bytes {missing}"
        )
    ranks = {
        token.decode("latin-1").translate(_BYTE_TO_CHAR): rank
        for token, rank in ranks.items()
    }
    merges = filter(
        None, (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    )

    tokenizer = Tokenizer(models.BPE(ranks, list(merges), ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def encode(text: Column | str, vocabulary: str) -> Column:
    """Tokenize a text column into ``struct(ids, starts, ends)``: token IDs and their character offsets.

    Token ``i`` covers the code points in ``[starts[i], ends[i])``; if a character spans several tokens,
    all of them cover it. No special tokens are added. Null or empty text yields no tokens, and invalid
    UTF-8 bytes are encoded as U+FFFD.
    """

    @F.arrow_udf(_ENCODED_SCHEMA)
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _Codec(vocabulary).encode(batches)

    return encode_udf(F.make_valid_utf8(text_of(text)))


def decode(ids: Column | str, vocabulary: str) -> Column:
    """Decode any sequence of token IDs into ``struct(head, text, tail)``.

    Token bytes are concatenated before UTF-8 decoding, so characters that span tokens stay intact.
    If a sequence starts or ends mid-character, those bytes are returned in ``head`` and ``tail``;
    one sequence's tail and the next one's head form the character. Other invalid bytes, and null or
    unknown IDs, become U+FFFD. A null sequence is treated as empty.
    """
    result_type = pa.struct(
        {"head": pa.binary(), "text": pa.string(), "tail": pa.binary()}
    )

    @F.arrow_udf("head binary, text string, tail binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for byte_strings in map(
            _Codec(vocabulary).decode, iter_slices(batches, _MAX_BATCH_IDS)
        ):
            yield pa.array(
                [_split_at_utf8_boundaries(value.as_py()) for value in byte_strings],
                result_type,
            )

    return decode_udf(F.coalesce(ids, F.array()).cast("array<long>"))


def round_trip(text: Column | str, vocabulary: str) -> Column:
    """Encode and decode in one pass, returning the fields of :func:`encode` plus the ``decoded`` bytes."""

    @F.arrow_udf(f"{_ENCODED_SCHEMA}, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary)
        for tokens in codec.encode(batches):
            fields = [*tokens.flatten(), codec.decode(tokens.field("ids"))]
            yield pa.StructArray.from_arrays(fields, [*tokens.type.names, "decoded"])

    return round_trip_udf(F.make_valid_utf8(text_of(text)))


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, ...]:
    """Return the final pair that BPE merges to form a token, or an empty tuple if no merge produces it."""
    parts = list(token)
    while len(parts) > 2:
        merges = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not merges:
            break
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts) if len(parts) == 2 else ()


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _split_at_utf8_boundaries(content: bytes) -> tuple[bytes, str, bytes]:
    start = 0
    while start < min(3, len(content)) and _is_continuation_byte(content[start]):
        start += 1
    text, consumed = codecs.utf_8_decode(content[start:], "replace", False)
    return content[:start], text, content[start + consumed :]


class _Codec:
    """A per-task tokenizer with lookup tables for the bytes and character counts of each token ID."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        token_to_id = self.tokenizer.get_vocab()
        # The entry after the last ID is the fallback for all unknown IDs.
        tokens = [_REPLACEMENT_CHAR_BYTES] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            tokens[token_id] = token.translate(_CHAR_TO_BYTE).encode("latin-1")
        self.bytes = pa.array(tokens, pa.binary())
        self.sizes = pc.binary_length(self.bytes).to_numpy()
        is_continuation = _is_continuation_byte(
            np.frombuffer(b"".join(tokens), np.uint8)
        )
        offsets = sizes_to_offsets(self.sizes)
        self.characters_begun = np.diff(
            sizes_to_offsets(~is_continuation)[offsets]
        ).astype(np.int32)
        self.characters_touched = self.characters_begun + is_continuation[offsets[:-1]]

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
        """Encode each distinct word once per large slice, yielding the much larger results in small chunks."""
        for texts in iter_slices(batches, _MAX_BATCH_BYTES):
            words, start = split_words(texts), 0
            ids_by_word = self._encode_words(words.distinct)
            for chunk in iter_slices([texts], _MAX_RESULT_BYTES):
                bounds = words.bounds[start : start + len(chunk) + 1]
                ids = ids_by_word.take(words.codes[bounds[0] : bounds[-1]])
                yield self._with_offsets(
                    ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds - bounds[0]]
                )
                start += len(chunk)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        unknown_id = len(self.bytes) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        bounds = sequences.offsets.to_numpy()
        return pc.binary_join(pa.ListArray.from_arrays(bounds - bounds[0], tokens), b"")

    def _with_offsets(self, ids: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
        char_offsets = sizes_to_offsets(self.characters_begun[ids]).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        fields = [
            pa.ListArray.from_arrays(bounds, part)
            for part in (ids, ends - self.characters_touched[ids], ends)
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(words), _MAX_BATCH_WORDS):
            chunk = words[start : start + _MAX_BATCH_WORDS].to_pylist()
            (encoding,) = self.tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        # Every byte belongs to exactly one token, so word boundaries can be recovered from byte offsets.
        bounds = np.searchsorted(
            sizes_to_offsets(self.sizes[ids]),
            sizes_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
