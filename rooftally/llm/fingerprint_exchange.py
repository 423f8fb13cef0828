"""Find rows whose hash may be duplicated, shuffling only a few bytes per row.

This is the distributed single-shot Bloom filter of Sanders, Schlag and Müller ("Communication
Efficient Algorithms for Fundamental Big Data Problems", 2013):

1. Each partition reduces its hashes to fingerprints, sorts them, and sends each *owner* the
   Golomb-coded fingerprints in that owner's range. A *ledger* maps the fingerprints back to rows.
2. Each owner replies to every message with a bitmap of the fingerprints it received more than once.
3. The bitmaps are joined with their sender's ledger and decoded into row addresses.

Each partition deduplicates its fingerprints before sending them, which limits skew: even a text that
makes up a third of the corpus reaches its owner only once per partition.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.llm import golomb
from rooftally.llm.rows import ADDRESS_COLUMNS
from rooftally.sources.scratch import materialize

# Maximum rows sorted per sender, and the approximate maximum of fingerprints compared per owner.
ROWS_PER_PEER = 2_000_000

# Fingerprints are sized so that about one in this many unique rows is a false positive.
FALSE_POSITIVE_ODDS = 1024

_SENDER_TYPE = pa.struct({"file": pa.int64(), "position": pa.int64()})
_MESSAGE_TYPE = pa.struct(
    {"owner": pa.int64(), "count": pa.int64(), "code": pa.binary()}
)
# In fingerprint order: packed row addresses (slots), and a bitmap marking each fingerprint's first row.
_LEDGER_TYPE = pa.struct(
    {
        "files": pa.list_(pa.int64()),
        "slot_type": pa.string(),
        "slots": pa.binary(),
        "starts": pa.binary(),
    }
)
_OUTBOX_SCHEMA = pa.schema(
    {
        "sender": _SENDER_TYPE,
        "ledger": _LEDGER_TYPE,
        "messages": pa.list_(_MESSAGE_TYPE),
    }
)
_REPLY_SCHEMA = pa.schema(
    {
        "sender": _SENDER_TYPE,
        "owner": pa.int64(),
        "count": pa.int64(),
        "bitmap": pa.binary(),
    }
)


def find_duplicate_candidates(
    hashes: DataFrame,
    odds: int = FALSE_POSITIVE_ODDS,
    rows_per_peer: int = ROWS_PER_PEER,
) -> DataFrame:
    """Return the addresses of all rows in ``hashes(file, position, hash)`` that share a hash, plus false positives."""
    outboxes = materialize(build_outboxes(hashes, odds, rows_per_peer))
    messages = outboxes.select("sender", F.inline("messages"))
    replies = messages.groupBy("owner").applyInArrow(
        _build_replies, from_arrow_schema(_REPLY_SCHEMA)
    )
    inboxes = replies.groupBy("sender").agg(
        F.expr("sort_array(collect_list((owner, count, bitmap))) AS replies")
    )
    ledgers_with_replies = outboxes.join(inboxes.hint("merge"), "sender").select(
        "ledger", "replies"
    )
    return ledgers_with_replies.mapInArrow(_decode_replies, "file long, position long")


def build_outboxes(hashes: DataFrame, odds: int, rows_per_peer: int) -> DataFrame:
    """Build one row per sender, containing its ledger and its message to each owner."""
    num_rows = hashes.count()
    num_peers = max(
        hashes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / rows_per_peer),
    )
    owner_range = max(1, math.ceil(num_rows * odds / num_peers))
    fingerprints = hashes.select(
        *ADDRESS_COLUMNS,
        F.pmod("hash", F.lit(owner_range * num_peers)).alias("fingerprint"),
    )
    to_outboxes = partial(
        _iter_outboxes, owner_range=owner_range, rows_per_peer=rows_per_peer
    )
    # Coalesce into fewer, larger senders so that the per-message overhead is negligible.
    return fingerprints.coalesce(num_peers).mapInArrow(
        to_outboxes, from_arrow_schema(_OUTBOX_SCHEMA)
    )


def _iter_outboxes(
    batches: Iterable[pa.RecordBatch], owner_range: int, rows_per_peer: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        if num_rows and num_rows + len(batch) > rows_per_peer:
            yield _build_outbox(pa.Table.from_batches(buffer), owner_range)
            buffer, num_rows = [], 0
        buffer.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield _build_outbox(pa.Table.from_batches(buffer), owner_range)


def _build_outbox(rows: pa.Table, owner_range: int) -> pa.RecordBatch:
    rows = rows.sort_by("fingerprint")
    fingerprints = rows["fingerprint"].to_numpy()
    is_first = np.diff(fingerprints, prepend=-1) > 0
    owner_ids, offsets = np.divmod(fingerprints[is_first], owner_range)
    owners, owner_starts = np.unique(owner_ids, return_index=True)
    messages = [
        {"owner": owner, "count": len(values), "code": golomb.encode(values)}
        for owner, values in zip(owners, np.split(offsets, owner_starts[1:]))
    ]

    files, file_indices = np.unique(rows["file"].to_numpy(), return_inverse=True)
    slots = rows["position"].to_numpy() * len(files) + file_indices
    slots = slots.astype(np.min_scalar_type(slots.max()))
    ledger = {
        "files": files,
        "slot_type": slots.dtype.str,
        "slots": slots.tobytes(),
        "starts": np.packbits(is_first).tobytes(),
    }
    sender = rows.select(ADDRESS_COLUMNS).slice(0, 1).to_pylist()[0]
    return pa.RecordBatch.from_pylist(
        [{"sender": sender, "ledger": ledger, "messages": messages}], _OUTBOX_SCHEMA
    )


def _build_replies(messages: pa.Table) -> pa.Table:
    counts = messages["count"].to_pylist()
    received = np.concatenate(
        [*map(golomb.decode, messages["code"].to_pylist(), counts)]
    )
    _, inverse, frequencies = np.unique(
        received, return_inverse=True, return_counts=True
    )
    bitmaps = [
        np.packbits(bits).tobytes()
        for bits in np.split(frequencies[inverse] > 1, np.cumsum(counts)[:-1])
    ]
    return messages.select(["sender", "owner", "count"]).append_column(
        "bitmap", pa.array(bitmaps, pa.binary())
    )


def _decode_replies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ledger, replies in zip(batch["ledger"], batch["replies"]):
            ledger = ledger.as_py()
            slots = np.frombuffer(ledger["slots"], ledger["slot_type"]).astype(np.int64)
            fingerprint_indices = (
                np.cumsum(_unpack_bitmap(ledger["starts"], len(slots))) - 1
            )
            has_remote_match = np.concatenate(
                [
                    _unpack_bitmap(reply["bitmap"], reply["count"])
                    for reply in replies.as_py()
                ]
            )
            is_candidate = has_remote_match | (np.bincount(fingerprint_indices) > 1)
            positions, file_indices = np.divmod(
                slots[is_candidate[fingerprint_indices]], len(ledger["files"])
            )
            yield pa.record_batch(
                [np.array(ledger["files"], np.int64)[file_indices], positions],
                ADDRESS_COLUMNS,
            )


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).astype(bool)
