"""Exact substring deduplication using sharded suffix automata.

The *reference* holds the first occurrence of each potentially duplicated passage. It is split into small
shards, with one suffix automaton per shard. Later text is streamed through the automata, and every maximal
match of at least ``min_words`` is removed. Matching all text against all shards would take quadratic time,
so each window of ``min_words`` is routed by its anchor (see :mod:`rooftally.llm.anchors`):

1. A segment with a unique anchor has no duplicates. This filters out most text without shuffling it.
2. For every other anchor, the first segment is added to the reference. The rest are matched against its
   shard, which is broadcast if it is one of the hottest.
3. Windows that do not match their shard may still match each other. They are retried in another iteration,
   anchored by a hash of the full window. A third iteration is only needed if those hashes collide.

Identical windows are always routed to the same shard, and every match is verified by an automaton, so the
result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rooftally.llm import anchors
from rooftally.llm.columns import text_of
from rooftally.llm.fingerprint_exchange import find_duplicate_candidates
from rooftally.llm.rows import (
    ADDRESS_COLUMNS,
    with_row_address,
    keep_rows_by_address,
    drop_rows_by_address,
    stored,
    unpack_row,
)
from rooftally.llm.suffix_automaton import PACKED_BYTES_PER_WORD, SuffixAutomaton
from rooftally.llm.word_arrays import WordArrays, build_range_mask, slice_text_batches

MIN_WORDS = 20

# A shard holds the reference segments that start in the same block of this many words in one document.
SHARD_WORDS = 2048

# Maximum total size of the broadcast automata, and approximate limit on the text one task matches against a shard.
BROADCAST_BYTES = 32 << 20
TASK_BYTES = 16 << 20

# Up to N anchors and shards are treated as hot keys. Any other key accounts for less than 1/N of the total.
_HOT_ANCHOR_THRESHOLD = 10_000

# A passage is a slice of a row's text beginning at word offset ``start``. Rows are ordered by ``_ROW_KEY``.
_ROW_KEY = ["doc_id", *ADDRESS_COLUMNS]
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PASSAGE_TYPE = pa.struct({"start": pa.int64(), "text": pa.binary()})
_MATCH_RESULT_TYPE = pa.struct(
    {"matched": pa.list_(_SPAN_TYPE), "unmatched": pa.list_(_PASSAGE_TYPE)}
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate passages, adding ``kept_text``, ``removed``, ``n_words`` and ``n_removed`` to every row.

    A word is removed if it falls in a window of ``min_words`` that also occurs earlier, either in a row
    with a smaller ID or at an earlier offset in the same text. Windows are compared on the original input,
    so the first occurrence of a passage is kept unless it overlaps a duplicate. Words are split on ASCII
    whitespace and compared exactly. ``removed`` lists the zero-based ``start`` and ``end`` word offsets of
    each maximal removed span. ``kept_text`` omits those words and their trailing whitespace, and is
    otherwise unchanged.

    Null text is treated as empty, and null IDs sort first. Ties between rows with the same ID, including
    duplicate rows, are broken arbitrarily, so exactly one of them keeps a shared passage. Empty input gives
    empty output. Other columns pass through unless their names collide with an added column.

    Automata are broadcast hottest first, as long as they are guaranteed to fit in ``broadcast_bytes``.
    Each remaining automaton is built in the task that its passages are shuffled to, and hot ones are
    replicated across several tasks.
    """
    if min_words < 1:
        raise ValueError("a window needs at least one word")
    rows = with_row_address(docs)
    text_bytes = text_of(F.col("row")[text]).cast("binary")
    texts = rows.select(
        F.col("row")[doc_id].alias("doc_id"),
        *ADDRESS_COLUMNS,
        F.expr("0L AS start"),
        text_bytes.alias("text"),
    )
    spans = stored(_find_repeated_spans(texts, min_words, shard_words, broadcast_bytes))

    # Join only the rows that have spans to remove.
    affected_rows = keep_rows_by_address(rows, spans).join(spans, ADDRESS_COLUMNS)
    rows_with_spans = affected_rows.unionByName(
        drop_rows_by_address(rows, spans), allowMissingColumns=True
    )
    deduplicated = rows_with_spans.select(
        "row", _remove_spans(text_bytes, F.coalesce("spans", F.array())).alias("cut")
    ).select("row", "cut.*")
    return unpack_row(
        deduplicated.withColumn("kept_text", F.col("kept_text").cast("string")),
        *deduplicated.columns[1:],
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, shard_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return the address and matched ``spans`` of each row with duplicated text. Spans may overlap."""
    pending = texts.select(*ADDRESS_COLUMNS, F.struct("*").alias("row"))
    matched_dfs = []
    for seed in count():
        anchor_words = min_words if seed else (min_words + 1) // 2
        routes = stored(
            _build_routes(
                _split_into_segments(pending, min_words, anchor_words, seed),
                min_words,
                shard_words,
            )
        )
        match_results = stored(
            _match_against_reference(
                stored(_route_passages(pending, routes)), min_words, broadcast_bytes
            )
        )
        matched_dfs.append(
            match_results.where("size(matched) > 0").select(*ADDRESS_COLUMNS, "matched")
        )
        unmatched = match_results.select(*_ROW_KEY, F.inline("unmatched"))
        if unmatched.isEmpty():
            break
        pending = with_row_address(unmatched)
    return (
        reduce(DataFrame.union, matched_dfs)
        .groupBy(ADDRESS_COLUMNS)
        .agg(F.flatten(F.collect_list("matched")).alias("spans"))
    )


def _split_into_segments(
    pending: DataFrame, min_words: int, anchor_words: int, seed: int
) -> DataFrame:
    """Return one row per segment: passage address, row key, ``start`` within the row, ``windows`` and ``anchor``."""
    passages = pending.selectExpr(
        "file AS passage_file", "position AS passage_position", "row.*"
    )
    passthrough_cols = [
        name for name in passages.columns if name not in ("start", "text")
    ]

    def find_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = WordArrays(batch["text"])
            first_word_indices, window_counts, hashes = anchors.segments(
                words, min_words, anchor_words, seed
            )
            row_indices = words.text_of[first_word_indices]
            starts = (
                batch["start"].to_numpy()[row_indices]
                + first_word_indices
                - words.bounds[row_indices]
            )
            columns = [
                *batch.select(passthrough_cols).take(row_indices).columns,
                starts,
                window_counts,
                hashes,
            ]
            yield pa.record_batch(
                columns, [*passthrough_cols, "start", "windows", "anchor"]
            )

    return passages.mapInArrow(
        find_segments,
        passages.selectExpr(
            *passthrough_cols, "start", "0L AS windows", "0L AS anchor"
        ).schema,
    )


def _build_routes(segments: DataFrame, min_words: int, shard_words: int) -> DataFrame:
    """Return the address of each passage with a repeated anchor, and ``routes`` mapping its word ranges to shards."""
    segments = with_row_address(segments)
    candidates = find_duplicate_candidates(
        segments.select(*ADDRESS_COLUMNS, F.col("row.anchor").alias("hash"))
    )
    assigned = _assign_shards(
        unpack_row(keep_rows_by_address(segments, candidates)), shard_words
    )

    # Gaps and islands: consecutive segments routed to the same shard share a ``gap`` and merge into one range.
    route_key = [*ADDRESS_COLUMNS, "shard", "is_reference"]
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(route_key).orderBy("start")
    )
    ranges = (
        assigned.repartition(*ADDRESS_COLUMNS)
        .withColumn("gap", F.expr("start + windows") - cumulative_windows)
        .groupBy(*route_key, "gap")
        .agg(
            F.min("start").alias("start"),
            F.expr(f"max(start + windows) + {min_words - 1} AS end"),
        )
    )
    return ranges.groupBy(ADDRESS_COLUMNS).agg(
        F.expr("collect_list((shard, is_reference, start, end)) AS routes")
    )


def _assign_shards(candidates: DataFrame, shard_words: int) -> DataFrame:
    """Assign segments with a repeated anchor to the ``shard`` of its first segment, flagged ``is_reference``.

    To avoid skew, a hot anchor's first segment is found by aggregation and broadcast, so no single task
    receives all of its rows.
    """
    sort_key = F.struct(*_ROW_KEY, "start")
    hot_anchors = candidates.freqItems(["anchor"], 1 / _HOT_ANCHOR_THRESHOLD).select(
        F.explode("anchor_freqItems").alias("anchor")
    )
    hot_groups = candidates.join(F.broadcast(hot_anchors), "anchor").groupBy("anchor")
    hot_anchor_stats = F.broadcast(
        stored(
            hot_groups.agg(F.min(sort_key).alias("first"), F.count("*").alias("times"))
        )
    )

    anchor_window = Window.partitionBy("anchor")
    cold_segments = candidates.join(hot_anchor_stats, "anchor", "anti")
    cold_segments = cold_segments.withColumns(
        {
            "first": F.min(sort_key).over(anchor_window),
            "times": F.count("*").over(anchor_window),
        }
    )
    repeated_segments = (
        candidates.join(hot_anchor_stats, "anchor")
        .unionByName(cold_segments)
        .where("times > 1")
    )
    return repeated_segments.selectExpr(
        "passage_file AS file",
        "passage_position AS position",
        "start",
        "windows",
        f"xxhash64(first.file, first.position, first.start div {shard_words}) AS shard",
        "(first.file, first.position, first.start) = (file, position, start) AS is_reference",
    )


def _route_passages(pending: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract each routed range as its own passage, with ``shard``, ``is_reference`` and ``end`` columns."""
    routed = (
        keep_rows_by_address(pending, routes)
        .join(routes, ADDRESS_COLUMNS)
        .select("row.*", "routes")
    )
    output_schema = routed.selectExpr(
        *_ROW_KEY, "0L AS shard", "true AS is_reference", "start", "0L AS end", "text"
    ).schema

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = WordArrays(batch["text"])
            row_indices = _list_parent_indices(batch["routes"])
            shards, is_reference, starts, ends = batch["routes"].flatten().flatten()
            offsets = words.bounds[row_indices] - batch["start"].to_numpy()[row_indices]
            texts = words.passages(
                starts.to_numpy() + offsets, ends.to_numpy() + offsets
            )
            columns = [
                *batch.select(_ROW_KEY).take(row_indices).columns,
                shards,
                is_reference,
                starts,
                ends,
                texts,
            ]
            yield pa.record_batch(columns, output_schema.names)

    return routed.mapInArrow(extract_passages, output_schema)


def _match_against_reference(
    passages: DataFrame, min_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return the ``matched`` spans and ``unmatched`` sub-passages of each non-reference passage."""
    planned = passages.join(
        F.broadcast(_find_hot_shards(passages, broadcast_bytes)), "shard", "left"
    ).fillna({"tasks": 1})
    automata = _broadcast_automata(planned.where("tasks = 0 AND is_reference"))
    salt_expr = "if(is_reference, sequence(0, tasks - 1), array(pmod(xxhash64(file, position, start), tasks)))"
    shuffled = (
        planned.where("tasks > 0")
        .withColumn("tasks", F.explode(F.expr(salt_expr)))
        .repartition("shard", "tasks")
    )
    match_input = planned.where("tasks = 0 AND NOT is_reference").unionByName(shuffled)

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            results = []
            columns = batch.select(
                ["shard", "is_reference", "start", "text"]
            ).to_pydict()
            for shard, is_reference, start, text in zip(*columns.values()):
                if shard != current_shard:
                    current_shard = shard
                    reference_texts = set()
                    automaton = None
                if is_reference:
                    reference_texts.add(text)
                    continue
                if automaton is None and reference_texts:
                    automaton = SuffixAutomaton.of(map(bytes.split, reference_texts))
                elif automaton is None:
                    automaton = SuffixAutomaton.unpack(automata.value[shard])
                results.append(
                    _match_passage(automaton, start, text.split(), min_words)
                )
            row_keys = batch.select(_ROW_KEY).filter(pc.invert(batch["is_reference"]))
            yield pa.record_batch(
                [*row_keys.columns, *pa.array(results, _MATCH_RESULT_TYPE).flatten()],
                output_schema.names,
            )

    output_schema = StructType(
        [
            *match_input.select(_ROW_KEY).schema,
            *from_arrow_schema(pa.schema(_MATCH_RESULT_TYPE)),
        ]
    )
    return match_input.sortWithinPartitions("shard", F.desc("is_reference")).mapInArrow(
        match_batches, output_schema
    )


def _find_hot_shards(passages: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return the shards that receive the most text and the number of ``tasks`` that build each (0 if broadcast)."""
    shard_stats = passages.groupBy("shard").agg(
        F.expr("sum(if(is_reference, 0, octet_length(text))) AS wanted"),
        F.expr(
            f"sum(if(is_reference, octet_length(text) + {PACKED_BYTES_PER_WORD} * (end - start + 2), 0)) AS size"
        ),
    )
    shards, routed_bytes, automaton_bytes = (
        shard_stats.orderBy(F.desc("wanted"), "shard")
        .limit(_HOT_ANCHOR_THRESHOLD)
        .toArrow()
        .columns
    )
    task_counts = np.where(
        np.cumsum(automaton_bytes.to_numpy()) <= broadcast_bytes,
        0,
        1 + routed_bytes.to_numpy() // TASK_BYTES,
    )
    return passages.sparkSession.createDataFrame(
        pa.table({"shard": shards, "tasks": task_counts})
    )


def _broadcast_automata(reference: DataFrame) -> Broadcast:
    """Build each shard's automaton on the executors and broadcast the serialized automata, keyed by shard."""

    @F.arrow_udf("binary")
    def build_automata(shard_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                SuffixAutomaton.of(map(bytes.split, texts.as_py())).pack()
                for texts in shard_texts
            ],
            pa.binary(),
        )

    shards = reference.groupBy("shard").agg(F.collect_list("text").alias("texts"))
    collected = (
        shards.select("shard", build_automata("texts").alias("automaton"))
        .toArrow()
        .to_pydict()
    )
    return reference.sparkSession.sparkContext.broadcast(dict(zip(*collected.values())))


def _match_passage(
    automaton: SuffixAutomaton, start: int, words: list[bytes], min_words: int
) -> dict:
    """Split a passage into matched spans and unmatched sub-passages.

    Adjacent or overlapping windows with the same match status are merged. Otherwise, periodic text would
    produce one fragment per window.
    """
    matched, unmatched, run_start = [], [], 0
    match_lengths = islice(automaton.matching_statistics(words), min_words - 1, None)
    for is_match, windows in groupby(match_lengths, min_words.__le__):
        spans = matched if is_match else unmatched
        run_end = run_start + len(list(windows))
        merged_start = (
            spans.pop()[0] if spans and spans[-1][1] >= run_start else run_start
        )
        spans.append((merged_start, run_end + min_words - 1))
        run_start = run_end
    return {
        "matched": [
            {"start": start + span_start, "end": start + span_end}
            for span_start, span_end in matched
        ],
        "unmatched": [
            {"start": start + span_start, "text": b" ".join(words[span_start:span_end])}
            for span_start, span_end in unmatched
        ],
    }


def _remove_spans(text: Column, spans: Column) -> Column:
    output_schema = pa.schema(
        {
            "kept_text": pa.binary(),
            "removed": pa.list_(_SPAN_TYPE),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
        }
    )

    @F.arrow_udf(from_arrow_schema(output_schema))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
        ):
            words = WordArrays(batch["text"])
            offsets = words.bounds[_list_parent_indices(batch["spans"])]
            starts, ends = (
                bounds.to_numpy() + offsets
                for bounds in batch["spans"].flatten().flatten()
            )
            is_removed = build_range_mask(len(words), starts, ends)
            columns = [
                words.without(is_removed),
                words.spans(is_removed),
                words.counts,
                words.totals(is_removed),
            ]
            yield pa.StructArray.from_arrays(columns, output_schema.names)

    return remove_spans_udf(text, spans)


def _list_parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened list array."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())
