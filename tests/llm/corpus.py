"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

_SYLLABLES = (
    "an ber co del en fa gi ho in jo ka lu me no or pa qui re sta ti un ve".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "it's  they'll 'S don't 12 345.6 \n\n\n  end  ",
    "no break    em 　wide \x85next \x1c\x1f ​ ﻿mark",
    "ÉTÉ été été İstanbul ΟΔΥΣΣΕΥΣ straße ́alone ﬁ",
    "日本語のテキスト 한국어 🙂👩‍👩‍👧 𝔘𝔫𝔦",
    "nul\x00inside <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "line\r\nline\nline\n\n \nline",
    "x" * 30_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    pseudo_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    sentences = (
        " ".join(pseudo_words[i : i + 12]).capitalize() + "."
        for i in range(0, length, 12)
    )
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).strip()


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case and very long texts, duplicates, and nulls in every column except the ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 70_000),
        *map(prose, range(20)),
        prose(1),
        prose(1),
        prose(2).upper(),
        None,
    ]
    sources = ["web", None, "Books", "", "日本", "￿", "🙂"]
    languages = ["en", None, "de"]
    return [
        {
            "doc_id": 3 * i - 10,
            "text": text,
            "lang": languages[i % 3],
            "source": sources[i % 7],
        }
        for i, text in enumerate(texts)
    ]


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = pa.Table.from_pylist(tables.get(name, [])[part::3], schema)
            pq.write_table(
                arrow_table, corpus_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def run_sql(corpus_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{corpus_dir}/documents.parquet"))
    return sorted(connection.sql(query).fetchall())


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sort_nulls_first(map(tuple, df.collect()))


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
