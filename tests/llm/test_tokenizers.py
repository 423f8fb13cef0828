import base64
import hashlib
import subprocess
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from rooftally.llm import byte_bpe
from rooftally.llm.batches import iter_slices, resolve_tokenizer_path
from rooftally.llm.queries import read_table, token_counts, token_round_trips
from rooftally.llm.token_counts import (
    _TokenCounter,
    _SentencePieceCounter,
    count_tokens,
    prove_whole_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", " ", "　", "\x1c", "'s", "the", "É", "́", "<|endoftext|>"]
)
TEXT_LISTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return byte_bpe.load_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir):
    encode = build_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary
    encoded = [(doc_id, encode(text), text) for doc_id, text in read_texts(corpus_dir)]
    result_df = token_round_trips(spark, corpus_dir)
    assert collect_sorted_tuples(result_df) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("both(") == 1
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_arbitrary_text_encoding_matches_tiktoken(name):
    codec = byte_bpe._Codec(byte_bpe.load_ranks(resolve_tokenizer_path(name)))
    reference = build_tiktoken_encoding(name)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(TEXT_LISTS)
    def check(texts):
        ids = next(codec.encode([pa.array(["skipped", *texts])[1:]])).field("ids")
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_offsets_match_hf_tokenizers(spark, vocabulary):
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    docs_df = spark.createDataFrame(
        [(text, 1) for text in EDGE_CASE_TEXTS * 2], "text string, ids int"
    ).coalesce(1)
    for text, tokens in docs_df.select(
        "text", byte_bpe.encode("text", vocabulary)
    ).collect():
        expected = reference.encode(text or "", add_special_tokens=False)
        assert (tokens["ids"], list(zip(tokens["starts"], tokens["ends"]))) == (
            expected.ids,
            expected.offsets,
        )


def test_token_sequences_split_mid_character_can_be_reassembled(spark, vocabulary):
    text = "a🙂日本語 𝔘é"
    ids = build_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary(text)
    sequences = [
        sequence
        for split_at in range(len(ids) + 1)
        for sequence in (ids[:split_at], ids[split_at:])
    ] + [None, [64, None, -1, 10**12, 64]]
    df = spark.createDataFrame(
        [(sequence,) for sequence in sequences], "ids array<long>"
    ).coalesce(1)
    *decoded_parts, null_result, unknown_ids_result = [
        row[0] for row in df.select(byte_bpe.decode("ids", vocabulary)).collect()
    ]

    assert any(part["tail"] for part in decoded_parts)
    for left, right in list(pairwise(decoded_parts))[::2]:
        assert (
            left["text"] + (left["tail"] + right["head"]).decode() + right["text"]
            == text
        )
    assert (tuple(null_result), unknown_ids_result["text"]) == ((b"", "", b""), "a���a")


def test_invalid_utf8_is_treated_as_replacement_character(spark, vocabulary):
    whole_tokens = prove_whole_tokens(resolve_tokenizer_path("word_bpe_49k.json"))
    docs_df = spark.sql("SELECT explode(array(string(X'61FF'), 'a�')) AS text")
    invalid_row, replaced_row = docs_df.select(
        byte_bpe.encode("text", vocabulary), count_tokens("text", whole_tokens)
    ).collect()
    assert invalid_row == replaced_row


def test_slices_are_bounded_and_preserve_all_values():
    batches = [
        pa.array(["ab", "", "cd", "efghijk", "l"]),
        pa.array([], pa.string()),
        pa.array(["m"]),
    ]
    assert [chunk.to_pylist() for chunk in iter_slices(batches, 4)] == [
        ["ab", "", "cd"],
        ["efghijk"],
        ["l"],
        ["m"],
    ]


def test_corpus_token_counts_match_hf_tokenizers(spark, corpus_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    texts = read_texts(corpus_dir)
    counts = [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    result_df = token_counts(spark, corpus_dir)
    assert collect_sorted_tuples(result_df) == [(*row, row[2] > 2048) for row in counts]
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("counted(") == 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_arbitrary_text_token_counts_match_hf_tokenizers(name):
    counter = _TokenCounter(prove_whole_tokens(resolve_tokenizer_path(name)))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(TEXT_LISTS)
    def check(texts):
        expected = [
            len(reference.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    check()


def test_skips_bpe_merges_for_known_whole_tokens():
    counter = _TokenCounter(
        prove_whole_tokens(resolve_tokenizer_path("word_bpe_49k.json"))
    )
    counter.count(pa.array(["The house stands, and the zxqvjk falls."]))
    assert counter.merged_length.cache_info().misses == 1


def test_long_pre_tokens_are_not_cached():
    counter = _TokenCounter(
        prove_whole_tokens(resolve_tokenizer_path("word_bpe_49k.json"))
    )
    counter.count(pa.array(["zxqvjk " + "zxqvjk" * 500]))
    assert counter.merged_length.cache_info().currsize == 1


@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, "byte_bpe_multi_50k.tiktoken"])
def test_corpus_token_counts_match_sentencepiece_and_tiktoken(spark, corpus_dir, name):
    path = resolve_tokenizer_path(name)
    encode = (
        SentencePieceProcessor(model_file=path).encode
        if name == SENTENCEPIECE_MODEL
        else build_tiktoken_encoding(name).encode_ordinary
    )
    counts_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", count_tokens("text", prove_whole_tokens(path))
    )
    assert collect_sorted_tuples(counts_df) == [
        (doc_id, len(encode(text))) for doc_id, text in read_texts(corpus_dir)
    ]


def write_modified_model(output_dir: Path, fields: bytes) -> str:
    """Copy the SentencePiece model, append protobuf fields that override its own, and return the new path."""
    path = output_dir / "altered.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes() + fields
    )
    return str(path)


@pytest.mark.parametrize(
    "fields",
    ["", "1a021800", "1a022001"],
    ids=["unaltered", "no leading space", "collapsed spaces"],
)
def test_arbitrary_text_token_counts_match_sentencepiece(tmp_path, fields):
    path = write_modified_model(tmp_path, bytes.fromhex(fields))
    counter = _SentencePieceCounter(prove_whole_tokens(path))
    reference = SentencePieceProcessor(model_file=path)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(TEXT_LISTS)
    def check(texts):
        texts = [*texts, "<s>a</s> <unk> <0x41>", "▁ ▁a▁▁" + " " * 40 + "b" + " " * 17]
        assert counter.count(pa.array(texts)).to_pylist() == [
            len(reference.encode(text)) for text in texts
        ]

    check()


def test_sentencepiece_skips_bpe_merges_for_single_piece_words():
    counter = _SentencePieceCounter(
        prove_whole_tokens(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )
    counter.count(pa.array(["The house stands and the zxqvjk falls"]))
    assert counter.merged_length.cache_info().misses == 1


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        (bytes.fromhex("0a0a0a08") + "of▁the".encode(), "independently"),
        (bytes.fromhex("12021801"), "not a BPE"),
    ],
    ids=["a piece that spans two words", "a unigram model"],
)
def test_rejects_sentencepiece_models_that_cannot_be_counted_per_word(
    tmp_path, fields, complaint
):
    with pytest.raises(ValueError, match=complaint):
        prove_whole_tokens(write_modified_model(tmp_path, fields))


def test_vocab_entry_unreachable_by_merges_is_not_a_whole_token(tmp_path):
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.save(str(tmp_path / "unsplit.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))

    assert prove_whole_tokens(str(tmp_path / "tiny.json")).proven == set(vocab) - {
        "abc"
    }
    with pytest.raises(ValueError, match="pre-tokenizer"):
        prove_whole_tokens(str(tmp_path / "unsplit.json"))


def test_count_tokens_handles_duplicate_rows_and_column_name_collisions(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    docs_df = spark.createDataFrame(
        [("two words", 7, "x")] * 3 + [(None, None, None)],
        "body string, n_tokens int, text string",
    )
    counts_df = docs_df.withColumn(
        "n_tokens", count_tokens("body", prove_whole_tokens(path))
    )
    expected_count = len(
        Tokenizer.from_file(path).encode("two words", add_special_tokens=False)
    )
    assert (
        collect_sorted_tuples(counts_df)
        == [(None, 0, None)] + [("two words", expected_count, "x")] * 3
    )


def test_queries_module_imports_without_sentencepiece():
    script = (
        "import sys; sys.modules['sentencepiece'] = None; import rooftally.llm.queries"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(byte_bpe.__file__).parents[2],
        check=True,
    )
