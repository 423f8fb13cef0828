"""Near-duplicate detection with SimHash (Charikar, 2002), which maps similar texts to similar fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.columns import text_of
from rooftally.llm.components import connected_components
from rooftally.llm.hamming_links import find_hamming_links
from rooftally.llm.rows import (
    ADDRESS_COLUMNS,
    with_row_address,
    keep_rows_by_address,
    stored,
    unpack_row,
)
from rooftally.operators.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lower-cased, and each shingle of ``shingle_words`` words is joined with spaces and
    hashed with XXH64, seed 42. A bit is set if it is set in over half of the hashes, counting duplicates.
    A shorter text forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text_of(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Rows are linked if the Hamming distance between their fingerprints is at most ``max_distance``;
    fingerprint 0 gets no special treatment. ``component_id`` is the smallest ID in the row's connected
    component, and is null only if all IDs in the component are null. Duplicate rows are preserved.
    """
    fingerprints = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    clusters = _cluster_fingerprints(fingerprints, F.col("doc_id"), max_distance)
    component_ids = stored(
        clusters.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    labels = stored(
        salted_join(clusters, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
    )
    return salted_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per :func:`find_near_duplicates` component: one with the smallest ID."""
    rows, row = with_row_address(docs), F.col("row")
    fingerprint = simhash(row[text], shingle_words).alias("fingerprint")
    fingerprints = rows.select(
        *ADDRESS_COLUMNS, row[doc_id].alias("doc_id"), fingerprint
    )
    clusters = _cluster_fingerprints(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ADDRESS_COLUMNS),
        max_distance,
    )
    representatives = (
        clusters.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return unpack_row(keep_rows_by_address(rows, representatives))


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return ``(fingerprint, first, component)`` per distinct fingerprint; ``first`` is its minimum ``sort_key``."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = connected_components(find_hamming_links(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    labelled = distinct.join(labels.hint("merge"), "fingerprint", "left")
    return stored(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[islice(words, start, None) for start in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
