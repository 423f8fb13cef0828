"""Exact deduplication that shuffles only the texts that are likely duplicates.

A fingerprint exchange identifies duplicate candidates. Only their texts are shuffled, and they are
grouped by content, so a fingerprint collision never merges two different texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.columns import text_of
from rooftally.llm.fingerprint_exchange import (
    FALSE_POSITIVE_ODDS,
    find_duplicate_candidates,
)
from rooftally.llm.rows import (
    ADDRESS_COLUMNS,
    with_row_address,
    keep_rows_by_address,
    drop_rows_by_address,
    stored,
    unpack_row,
)
from rooftally.operators.joins import lookup_join


def find_exact_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    odds: int = FALSE_POSITIVE_ODDS
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Among rows with byte-identical text, the one with the largest ID is kept. Null and empty texts are
    treated as equal, and null IDs sort first. If several rows in a group share the largest ID, as with
    fully duplicated rows, all of them count toward ``group_size`` and exactly one is kept.
    """
    texts = _select_texts(with_row_address(docs), doc_id, text)
    digests = stored(texts.drop("text"))
    verified = stored(_verify_candidates(texts, digests, odds))
    unique = drop_rows_by_address(digests, verified).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return unique.unionByName(verified).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    odds: int = FALSE_POSITIVE_ODDS
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    rows = with_row_address(docs)
    texts = _select_texts(rows, doc_id, text)
    return unpack_row(
        drop_rows_by_address(
            rows, _verify_candidates(texts, texts, odds).filter("NOT kept")
        )
    )


def _text_digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _select_texts(rows: DataFrame, doc_id: str, text: str) -> DataFrame:
    content = text_of(F.col("row")[text])
    return rows.select(
        *ADDRESS_COLUMNS,
        F.col("row")[doc_id].alias("doc_id"),
        content.alias("text"),
        _text_digest(content),
    )


def _verify_candidates(texts: DataFrame, digests: DataFrame, odds: int) -> DataFrame:
    addresses = find_duplicate_candidates(
        digests.select(*ADDRESS_COLUMNS, F.xxhash64("digest").alias("hash")), odds
    )
    candidates = stored(keep_rows_by_address(texts, addresses))

    # Partial aggregation combines duplicates locally, so each text is shuffled at most once per task.
    groups = candidates.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", *ADDRESS_COLUMNS)).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    # Join rows back to their group on the digest to avoid shuffling the text a second time.
    is_unique_digest = F.count("*").over(Window.partitionBy("digest")) == 1
    kept_row = F.when(is_unique_digest, F.col("keeper")).otherwise(
        F.raise_error("two texts share a SHA-256 digest")
    )
    groups = groups.select("digest", kept_row.alias("keeper"), "group_size")

    return lookup_join(candidates.drop("text"), groups, ["digest"]).select(
        *ADDRESS_COLUMNS,
        "doc_id",
        "digest",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        F.expr("file = keeper.file AND position = keeper.position AS kept"),
    )
