"""Detect and collapse periodic repetition in text, such as that from faulty generators and page templates.

A *run* is a maximal sequence of words that spans at least twice its smallest period, meaning that
neither adjacent word extends it. Words are split on ASCII whitespace and compared exactly.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.basic_factors import find_runs
from rooftally.llm.batches import iter_slices
from rooftally.llm.columns import text_of
from rooftally.llm.rows import pack_row, unpack_row
from rooftally.llm.word_arrays import (
    SLICE_BYTES,
    WordArrays,
    build_range_mask,
    build_list_array,
)

MIN_RUN_WORDS = 12

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_FIELDS = {
    "n_words": "long",
    "n_dropped": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "binary",
}


def collapse_runs(
    docs: DataFrame, *, text: str = "text", min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Add ``runs``, the ``collapsed`` text, ``n_words`` and ``n_dropped`` to every row.

    ``runs`` lists the 0-based ``start``, ``length`` and ``period``, in words, of every run of at least
    ``min_words`` words, ordered by start and then period. Runs may overlap. ``collapsed`` is the text with
    every word after the first period of any run removed, along with that word's trailing whitespace.

    A null text is treated as empty and has no runs. Rows are processed independently, so IDs, ties and
    duplicates have no effect, there is no shuffle, and empty input gives empty output. Other columns pass
    through unless an added column has the same name. Worst-case memory is ``O(n log n)`` for ``n`` words.
    """
    with_runs = pack_row(docs, _detect_runs(text, min_words).alias("found")).select(
        "row", "found.*"
    )
    return unpack_row(
        with_runs.withColumn("collapsed", F.col("collapsed").cast("string")),
        *_RESULT_FIELDS
    )


def longest_run(runs: Column | str) -> Column:
    """Return the run with the most words (the first on a tie), or null if there are no runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )


def _detect_runs(text: str, min_words: int) -> Column:
    @F.arrow_udf(", ".join(map(" ".join, _RESULT_FIELDS.items())))
    def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, SLICE_BYTES):
            yield _collapse_batch(WordArrays(texts), min_words)

    return periodic_runs(text_of(text).cast("binary"))


def _collapse_batch(words: WordArrays, min_words: int) -> pa.Array:
    codes, vocab = words.encoded()
    starts, lengths, periods = find_runs(words.text_of * len(vocab) + codes, min_words)
    text_indices = words.text_of[starts]
    runs = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], lengths, periods], _RUN_FIELDS
    )
    is_dropped = build_range_mask(len(words), starts + periods, starts + lengths)
    return pa.StructArray.from_arrays(
        [
            words.counts,
            words.totals(is_dropped),
            build_list_array(runs, text_indices, len(words.counts)),
            words.without(is_dropped),
        ],
        list(_RESULT_FIELDS),
    )
